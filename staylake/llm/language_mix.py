"""What a corpus consists of by language and source, and what each stage of its preparation takes away."""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylake.llm.broadcasts import broadcast_if_small
from staylake.llm.tokens import encoder
from staylake.llm.words import SPACED, blocks, runs
from staylake.sources.storage import freeze


def text_sizes(texts: DataFrame, tokenizer: str) -> DataFrame:
    """Rows (text_hash, words, tokens), one for each distinct hash of `texts` (text, text_hash). Null has neither."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of = encoder(tokenizer)
        for batch in batches:
            words = np.concatenate([np.zeros(0, np.int64), *(runs(block, SPACED).counts for block in blocks(batch.column(0)))])
            tokens = [len(ids_of.encode(text.as_py() or "")) // 4 for text in batch.column(0)]
            yield pa.RecordBatch.from_arrays([batch.column(1), pa.array(words, pa.int64()), pa.array(tokens, pa.int64())],
                                             names=["text_hash", "words", "tokens"])

    return (texts.select("text", "text_hash").mapInArrow(count, "text_hash long, words long, tokens long")
            .groupBy("text_hash").agg(F.max("words").alias("words"), F.max("tokens").alias("tokens")))


def language_mix(stages: list[tuple[str, DataFrame]], tokenizer: str | None = None) -> DataFrame:
    """Documents, words and tokens per language and source after each stage, and how many of each the stage took away.

    `stages` lists names and documents (lang, source, text and others) in order; the first is what there was at the start,
    which took nothing away. Returns step (from 0), stage, lang, source, documents, words, tokens, documents_removed,
    words_removed and tokens_removed. Null languages and sources are groups of their own, and a group of which nothing is
    left stays with zeros. Words end at white space. Empty tables give no rows.

    Most stages only drop documents, so a text is measured when it first appears and looked up by its hash afterwards.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    known, mixes = None, []
    for step, (name, documents) in enumerate(stages):
        documents = documents.select("lang", "source", "text", F.xxhash64("text").alias("text_hash"))
        fresh = documents
        if known is not None:
            unknown = freeze(documents.select("text_hash").distinct().join(known, "text_hash", "left_anti"))
            fresh = documents.join(broadcast_if_small(unknown), "text_hash", "left_semi")
        sizes = freeze(text_sizes(fresh, tokenizer))
        known = sizes if known is None else known.unionByName(sizes)
        mixes.append(documents.drop("text").join(known, "text_hash").groupBy("lang", "source")
                     .agg(F.count(F.lit(1)).alias("documents"), F.sum("words").alias("words"), F.sum("tokens").alias("tokens"))
                     .select(F.lit(step).alias("step"), "lang", "source", "documents", "words", "tokens"))
    counted = mixes[0]
    for mix in mixes[1:]:
        counted = counted.unionByName(mix)
    # One row for each language and source with its figures by step: as many as there are groups, not documents.
    figures = F.map_from_entries(F.collect_list(F.struct("step", F.struct("documents", "words", "tokens"))))
    names = F.array(*[F.struct(F.lit(step).alias("step"), F.lit(name).alias("stage")) for step, (name, _) in enumerate(stages)])
    by_step = counted.groupBy("lang", "source").agg(figures.alias("figures")).select("lang", "source", "figures", F.explode(names).alias("at"))

    def figure(name: str, step):
        return F.coalesce(F.try_element_at("figures", step)[name], F.lit(0))

    kinds, at = ("documents", "words", "tokens"), F.col("at.step")
    removed = [F.when(at > 0, figure(k, at - 1) - figure(k, at)).otherwise(0).alias(f"{k}_removed") for k in kinds]
    return by_step.select("at.step", "at.stage", "lang", "source", *[figure(k, at).alias(k) for k in kinds], *removed)
