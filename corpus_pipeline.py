"""From raw documents to training sequences, in five stages.

Each stage takes the documents that the one before kept and returns documents with the same columns; the last returns the
pieces of packed sequences. `run` writes every stage as Parquet in the shared work folder and reads it again, so a lost
executor repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylake.llm import decontamination, language_mix, packing, quality_rules, repeats, similar_sets
from staylake.llm.broadcasts import broadcast_if_small
from staylake.sources.storage import freeze, work_dir


def without(documents: DataFrame, doc_ids: DataFrame) -> DataFrame:
    """Documents whose id is not among `doc_ids`; those without an id stay."""
    return documents.join(broadcast_if_small(freeze(doc_ids.select("doc_id").distinct())), "doc_id", "left_anti")


def short_batches(spark: SparkSession) -> None:
    """Send texts to Python workers in batches of at most 8 MB: a batch is held on both sides, once for each core."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(8 << 20))


def drop_bad_texts(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Drop what the quality rules reject. A repeated id goes only if all its rows are rejected."""
    short_batches(spark)
    judged = quality_rules.judge(documents, spark.read.parquet(f"{folder}/labels.parquet"))
    return without(documents, judged.groupBy("doc_id").agg(F.max("kept").alias("kept")).filter(~F.col("kept")))


def keep_one_of_each_group(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies, and one row of each repeated id."""
    short_batches(spark)
    groups = similar_sets.similar_groups(documents)
    rest = without(documents, groups.filter("doc_id <> component_id"))
    repeated = freeze(rest.groupBy("doc_id").agg(F.count(F.lit(1)).alias("n")).filter("n > 1 and doc_id is not null"))
    if repeated.isEmpty():
        return rest
    again = rest.join(broadcast_if_small(repeated.select("doc_id")), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return without(rest, repeated).unionByName(again)


def cut_repeated_passages(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Cut passages of over 50 words that other places repeat out of the texts; documents of which nothing is left go."""
    short_batches(spark)
    found = repeats.remove_repeated_words(documents, 51, as_text=True)
    cut = F.size("removed") > 0
    return (found.withColumn("text", F.when(cut, F.col("kept")).otherwise(F.col("text")))
            .withColumn("n_chars", F.when(cut, F.length("text")).otherwise(F.col("n_chars")).cast(documents.schema["n_chars"].dataType))
            .filter(~cut | F.col("text").rlike(r"\S")).select(documents.columns))


def drop_contaminated(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Drop documents of which a twentieth or more is evaluation items."""
    short_batches(spark)
    judged = decontamination.contamination(documents, spark.read.parquet(f"{folder}/benchmark.parquet"))
    return without(documents, judged.filter("contaminated"))


def pack_sequences(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Pack the tokens of what is left into sequences of at most 2,048."""
    short_batches(spark)
    return packing.pack_documents(documents, keep_encoder=False)


STAGES = [
    ("quality rules", drop_bad_texts),
    ("near copies", keep_one_of_each_group),
    ("repeated passages", cut_repeated_passages),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def apply_stages(spark: SparkSession, folder: str, stages: list) -> list[DataFrame]:
    """The stored documents and what each of the stages made of them."""
    location = work_dir(spark, "corpus")
    results = [spark.read.parquet(f"{folder}/documents.parquet")]
    for number, (_, stage) in enumerate(stages):
        stage(spark, results[-1], folder).write.parquet(f"{location}/{number}")
        results.append(spark.read.parquet(f"{location}/{number}"))
    return results


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Run all stages over the stored documents; returns the packed pieces."""
    return apply_stages(spark, folder, STAGES)[-1]


def corpus_language_mix(spark: SparkSession, folder: str) -> DataFrame:
    """What the filters remove, by language and source. Packing is left out, as it keeps every document whole."""
    filters = STAGES[:-1]
    names = ["stored", *(name for name, _ in filters)]
    return language_mix.language_mix(list(zip(names, apply_stages(spark, folder, filters), strict=True)))
