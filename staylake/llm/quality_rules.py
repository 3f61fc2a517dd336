"""Quality rules whose cutoffs come with a guarantee: few good documents are rejected in any language.

Each document gets a few signals of bad text. For each language, cutoffs for all signals together are tried from lenient to
strict on labelled documents held out for the purpose. They are accepted while an exact binomial test shows that the share
of good documents they reject is below the tolerance. Testing in a fixed order and stopping at the first failure needs no
correction within a language; over all languages the error level is divided by their number. Without enough labels nothing
can be shown, and the rule rejects nothing.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staylake.llm.broadcasts import broadcast_if_small
from staylake.llm.words import (ALPHANUMERIC, SPACED, Block, Words, blocks, mixed, prefix_hashes, runs, span_hashes,
                                sums_by_text, window_hashes)
from staylake.sources.storage import freeze

#: Good documents that all cutoffs of a language together may reject, and the chance that this is exceeded anywhere.
TOLERANCE, ERROR = 0.05, 0.05
#: Shares of good documents beyond a tried cutoff of each signal, lenient first; the last is the whole tolerance.
TRIED = (0.0, 0.0005, 0.001, 0.002, 0.003, 0.004, 0.005, 0.006, 0.008, 0.01, 0.0125, 0.015, 0.02, 0.025, 0.03, 0.04, 0.05)
#: Labelled documents from which offensive words are learned, and the most words kept.
LEXICON_SAMPLE, LEXICON_WORDS = 20_000, 10_000
#: Inflected words are also known by their first bytes.
STEM_BYTES = 5
REPEAT_WINDOW = 8
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals", "n_marks", "n_offensive")
_SYMBOLS, _CAPITALS, _MARKS = (np.isin(np.arange(256), list(x)) for x in (b"#*$%&|<>", range(65, 91), b"!"))


def signals() -> dict[str, Column]:
    """Signals of bad text by name; the higher, the worse."""
    words, chars = F.greatest(F.col("n_words"), F.lit(1)), F.greatest(F.col("word_chars"), F.lit(1))
    return {"symbols": F.col("n_symbols") / words, "repeats": F.col("n_repeat_words") / words,
            "capitals": F.col("n_capitals") / chars, "marks": F.col("n_marks") / words,
            "offensive": F.col("n_offensive").cast("double")}


def repeated_words(hashes: np.ndarray, words: Words, size: int = REPEAT_WINDOW) -> np.ndarray:
    """Words of each text that lie in a run of `size` words found twice or more in that text."""
    windows, at = window_hashes(hashes, words.offsets, size)
    text = np.searchsorted(words.offsets, at, "right").astype(np.uint64)
    _, group, counts = np.unique(mixed(windows + text), return_inverse=True, return_counts=True)
    first = at[counts[group] > 1]
    change = np.zeros(len(hashes) + 1, np.int64)
    change[first] += 1
    change[first + size] -= 1
    return sums_by_text(np.cumsum(change)[:-1] > 0, words.offsets)


def repeated_lines(block: Block, sums: np.ndarray) -> np.ndarray:
    """Lines of each text that hold a word and equal an earlier line."""
    lines = runs(block, np.arange(256) != 10)
    inked = np.concatenate([[0], np.cumsum(SPACED[block.data])])
    worded = inked[lines.ends] > inked[lines.starts]
    text = np.repeat(np.arange(len(lines.counts)), lines.counts)[worded]
    keys = mixed(span_hashes(sums, lines.starts[worded], lines.ends[worded]) + text.astype(np.uint64))
    _, first = np.unique(keys, return_index=True)
    again = np.ones(len(keys), bool)
    again[first] = False
    return np.bincount(text[again], minlength=len(lines.counts))


def words_and_stems(block: Block) -> tuple[Words, np.ndarray, np.ndarray]:
    """The lower-cased words of a block, their hashes, and the hashes of their stems."""
    block = block.lowered()
    words, sums = runs(block, ALPHANUMERIC), prefix_hashes(block.data)
    return (words, span_hashes(sums, words.starts, words.ends),
            span_hashes(sums, words.starts, np.minimum(words.starts + STEM_BYTES, words.ends)))


def count_text(column: pa.Array, offensive: np.ndarray) -> np.ndarray:
    """The values named in COUNTS for every text, one column each."""
    out = np.zeros((len(column), len(COUNTS)), np.int64)
    for block in blocks(column):
        words, sums = runs(block, SPACED), prefix_hashes(block.data)
        hashes = span_hashes(sums, words.starts, words.ends)
        characters = SPACED[block.data] & ((block.data & 0xC0) != 0x80)
        plain, whole, stems = words_and_stems(block)
        known = np.isin(whole, offensive) | np.isin(stems, offensive)
        out[block.first : block.first + len(words.counts)] = np.column_stack([
            words.counts, sums_by_text(characters, block.offsets), sums_by_text(_SYMBOLS[block.data], block.offsets),
            repeated_lines(block, sums), repeated_words(hashes, words),
            sums_by_text(_CAPITALS[block.data], block.offsets), sums_by_text(_MARKS[block.data], block.offsets),
            sums_by_text(known, plain.offsets)])
    return out


def offensive_words(documents: DataFrame, labels: DataFrame) -> np.ndarray:
    """Hashes of words and stems that mark toxic documents: in at least 5 of them, and at most one use in five elsewhere.

    Learned from LEXICON_SAMPLE labelled documents at most, none of which is used to test cutoffs.
    """
    sample = (labels.filter(~held_out()).filter(F.col("toxic").isNotNull()).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(LEXICON_SAMPLE))

    def distinct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            toxic = batch.column(1).to_numpy(zero_copy_only=False)
            for block in blocks(batch.column(0)):
                words, whole, stems = words_and_stems(block)
                hashes = np.concatenate([whole, stems])
                text = np.tile(np.repeat(np.arange(len(words.counts)), words.counts), 2)
                _, first = np.unique(mixed(hashes + text.astype(np.uint64)), return_index=True)
                yield pa.RecordBatch.from_arrays([pa.array(hashes[first].view(np.int64)),
                                                  pa.array(toxic[block.first + text[first]].astype(np.int64))],
                                                 names=["word", "toxic"])

    # The sample has a fixed size, so it can go to every task.
    used = documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("text", "toxic")
    rows = (used.mapInArrow(distinct, "word long, toxic long").groupBy("word")
            .agg(F.sum("toxic").alias("toxic"), F.count(F.lit(1)).alias("n"))
            .filter((F.col("toxic") >= 5) & (5 * (F.col("n") - F.col("toxic")) <= F.col("toxic")))
            .orderBy(F.desc("toxic"), "word").limit(LEXICON_WORDS).collect())
    return np.sort(np.array([r.word for r in rows], np.int64).view(np.uint64))


def measured(documents: DataFrame, offensive: np.ndarray) -> DataFrame:
    """Columns doc_id, stratum (language) and COUNTS for every document."""
    shared = documents.sparkSession.sparkContext.broadcast(offensive)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = count_text(batch.column("text"), shared.value)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("stratum"), *map(pa.array, counts.T)],
                                             names=["doc_id", "stratum", *COUNTS])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", F.coalesce("lang", F.lit("")).alias("stratum"), "text").mapInArrow(
        run, f"doc_id {kind}, stratum string, " + ", ".join(f"{c} long" for c in COUNTS))


def held_out() -> Column:
    """Half of the labelled documents test cutoffs; the other half proposes them."""
    return F.pmod(F.xxhash64("doc_id", F.lit("held out")), F.lit(2)) == 0


def rejects_few(rejected: int, good: int, share: float, error: float) -> bool:
    """Exact binomial test: at a true rejection rate of `share`, so few rejections would have at most this chance."""
    if not good or rejected / good >= share:
        return False
    logs = [math.lgamma(good + 1) - math.lgamma(k + 1) - math.lgamma(good - k + 1) + k * math.log(share)
            + (good - k) * math.log1p(-share) for k in range(rejected + 1)]
    return math.fsum(map(math.exp, logs)) <= error


def safe_cutoffs(scored: DataFrame, tolerance: float = TOLERANCE, error: float = ERROR) -> DataFrame:
    """Cutoffs per stratum and signal, for strata where they are shown to be safe together: stratum, signal, cutoff.

    `scored` has the good labelled documents: stratum, held (whether held out) and the columns of `signals`. A document is
    rejected if any signal is above its cutoff.
    """
    names = list(signals())
    scored = freeze(scored.select("stratum", "held", *names))
    tried = freeze(scored.filter(~F.col("held")).groupBy("stratum").agg(*[
        F.percentile_approx(n, [1 - share for share in TRIED], 100_000).alias(f"tried_{n}") for n in names]))

    def beyond(name: str) -> Column:
        return F.size(F.filter(f"tried_{name}", lambda cutoff: F.col(name) > cutoff))

    counts = (scored.filter("held").join(broadcast_if_small(tried), "stratum")
              .groupBy("stratum", F.greatest(*map(beyond, names)).alias("beyond")).agg(F.count(F.lit(1)).alias("n")))
    level = error / max(1, tried.count())

    def choose(rows: pd.DataFrame) -> pd.DataFrame:
        chosen = None
        for k in range(len(TRIED)):
            # Cutoffs fall along the list, so a value above cutoff k is also above all later ones.
            rejected = int(rows.loc[rows["beyond"] >= len(TRIED) - k, "n"].sum())
            if not rejects_few(rejected, int(rows["n"].sum()), tolerance, level):
                break
            chosen = k
        return rows[["stratum"]].head(0 if chosen is None else 1).assign(step=chosen)

    steps = counts.groupBy("stratum").applyInPandas(choose, "stratum string, step int")
    cutoffs = F.explode(F.array(*[F.struct(F.lit(n).alias("signal"), F.get(f"tried_{n}", F.col("step")).alias("cutoff"))
                                  for n in names])).alias("one")
    return tried.join(steps, "stratum").select("stratum", cutoffs).select("stratum", "one.*")


def judge(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Word counts, and whether each document is kept, for all `documents` (`doc_id`, `text`, `lang`).

    `labels` has doc_id, quality and toxic (1 or 0); good documents are those with quality 1 that are not toxic. A
    document is rejected outright (`base_failed`) with under 20 words or with over 30 % of its words in repeated runs,
    and else if a signal is above a cutoff shown to be safe for its language. Null texts have no words. Languages without
    enough labels get no cutoffs; null counts as a language. Repeated ids keep all rows.
    """
    counted = freeze(measured(documents, offensive_words(documents, labels)))
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    scored = counted.withColumns(signals()).withColumn("base_failed", failed)
    good = labels.groupBy("doc_id").agg(F.min("quality").alias("quality"), F.max("toxic").alias("toxic")).filter(
        "quality = 1 and coalesce(toxic, 0) = 0")
    cutoffs = safe_cutoffs(scored.filter(~F.col("base_failed")).join(good, "doc_id").withColumn("held", held_out()))
    # One row for each language, so the documents need not move.
    by_stratum = broadcast_if_small(freeze(
        cutoffs.groupBy("stratum").agg(F.map_from_entries(F.collect_list(F.struct("signal", "cutoff"))).alias("cut"))))
    above = [F.coalesce(F.col(n) > F.col("cut")[n], F.lit(False)) for n in signals()]
    rejected = above[0]
    for one in above[1:]:
        rejected = rejected | one
    return (scored.join(by_stratum, "stratum", "left")
            .select("doc_id", *COUNTS[:5], "base_failed", (~F.col("base_failed") & ~rejected).alias("kept")))


def judged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Judge all stored documents with cutoffs tested on the stored labels."""
    return judge(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/labels.parquet"))
