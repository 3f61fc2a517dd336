"""Passages of evaluation items found in documents, by a prefix-filtered set join.

An item is cut into windows of 13 consecutive words; a shorter item is one window. A document contains a window only if
it contains the window's rarest word, so that word alone is joined, with its place in the window as a positional bound.
What remains is compared over the whole window. Rarity is counted over all documents.

Items are the query set. They are read in blocks of bounded size, each sent to all tasks; documents never move.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylake.llm.words import ALPHANUMERIC, blocks, prefix_hashes, runs, span_hashes, word_sums, words_between

WINDOW = 13
#: Bytes of item texts in one block.
BLOCK_BYTES = 32 << 20


class ItemWindows:
    """The distinct windows of a block of items and the items that have each of them."""

    def __init__(self, items: list[tuple[str, str]]):
        hashes, lengths, owners, words = [], [], [], []
        texts = pa.array([text for _, text in items], pa.string())
        for block in blocks(texts):
            block = block.lowered()
            found = runs(block, ALPHANUMERIC)
            values = span_hashes(prefix_hashes(block.data), found.starts, found.ends)
            sums = word_sums(values)
            for k, (first, last) in enumerate(zip(found.offsets[:-1], found.offsets[1:], strict=True)):
                size = min(WINDOW, last - first)
                if size:
                    starts = np.arange(first, last - size + 1)
                    hashes.append(words_between(sums, starts, starts + size))
                    lengths.append(np.full(len(starts), size))
                    owners.append(np.full(len(starts), block.first + k))
                    words.append(np.pad(values[starts[:, None] + np.arange(size)], ((0, 0), (0, WINDOW - size))))
        self.items = [name for name, _ in items]
        empty = np.zeros(0, np.int64)
        hashes = np.concatenate(hashes) if hashes else np.zeros(0, np.uint64)
        owners = np.concatenate(owners) if owners else empty
        order = np.argsort(hashes, kind="stable")
        self.hashes, first = np.unique(hashes, return_index=True)
        self.owners = owners[order]
        self.owner_offsets = np.searchsorted(hashes[order], self.hashes)
        self.owner_offsets = np.append(self.owner_offsets, len(order))
        self.lengths = (np.concatenate(lengths) if lengths else empty)[first]
        self._words = (np.concatenate(words) if words else np.zeros((0, WINDOW), np.uint64))[first]
        self.vocabulary = np.unique(self._words[np.arange(WINDOW) < self.lengths[:, None]])

    def order_by_rarity(self, counts: np.ndarray) -> None:
        """Choose each window's joined word: the one with the least count over the documents."""
        ranks = counts[np.searchsorted(self.vocabulary, self._words).clip(max=max(len(counts) - 1, 0))] if len(counts) else \
            np.zeros_like(self._words, np.int64)
        ranks = np.where(np.arange(WINDOW) < self.lengths[:, None], ranks, np.iinfo(np.int64).max)
        self.place = ranks.argmin(axis=1) if len(ranks) else np.zeros(0, np.int64)
        rarest = self._words[np.arange(len(self.place)), self.place]
        self.by_word = np.argsort(rarest, kind="stable")
        self.words, begins = np.unique(rarest[self.by_word], return_index=True)
        self.word_offsets = np.append(begins, len(rarest))
        del self._words

    def find(self, values: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Windows that occur among the words of some texts: (first word, window), the words given by their hashes."""
        if not len(self.words) or not len(values):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        at = np.searchsorted(self.words, values).clip(max=len(self.words) - 1)
        hit = np.flatnonzero(self.words[at] == values)
        at = at[hit]
        repeats = self.word_offsets[at + 1] - self.word_offsets[at]
        nth = np.arange(repeats.sum()) - np.repeat(np.cumsum(repeats) - repeats, repeats)
        window = self.by_word[np.repeat(self.word_offsets[at], repeats) + nth]
        position = np.repeat(hit, repeats)
        text = np.searchsorted(offsets, position, "right") - 1
        starts = position - self.place[window]
        inside = (starts >= offsets[text]) & (starts + self.lengths[window] <= offsets[text + 1])
        starts, window = starts[inside], window[inside]
        same = words_between(word_sums(values), starts, starts + self.lengths[window]) == self.hashes[window]
        return starts[same], window[same]


def _counts(documents: DataFrame, vocabulary: np.ndarray) -> np.ndarray:
    """How often each word of the vocabulary occurs in all documents."""
    shared = documents.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(shared.value), np.int64)
        for batch in batches:
            for block in blocks(batch.column(0)):
                block = block.lowered()
                found = runs(block, ALPHANUMERIC)
                values = span_hashes(prefix_hashes(block.data), found.starts, found.ends)
                at = np.searchsorted(shared.value, values).clip(max=len(total) - 1)
                total += np.bincount(at[shared.value[at] == values], minlength=len(total))
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], names=["word", "n"])

    result = np.zeros(len(vocabulary), np.int64)
    if len(vocabulary):
        for row in documents.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(
                F.sum("n").alias("n")).collect():
            result[row.word] = row.n
    return result


def find_items(documents: DataFrame, items: DataFrame) -> DataFrame:
    """Where evaluation items occur in documents: doc_id, n_words, spans and item_ids for every document.

    `documents` has doc_id and text, `items` has item_id and text. `spans` are the maximal runs of words that lie in an
    occurring window, [first, last) in words from 0; `item_ids` are the items with an occurring window, distinct and
    sorted as strings. Texts are compared as lower-cased runs of letters and digits. Null or wordless texts and items
    match nothing, items without an id are left out, and equal rows are kept. Without documents there are no rows.
    """
    spark = documents.sparkSession
    items = items.select(F.col("item_id").cast("string").alias("item_id"), F.coalesce("text", F.lit("")).alias("text")
                         ).dropna(subset=["item_id"])
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = int(size) // BLOCK_BYTES + 1
    state = "spans array<struct<first:long,last:long>>, item_ids array<string>"
    kind = documents.schema["doc_id"].dataType.simpleString()
    found = documents.select("doc_id", "text", F.lit(None).cast("long").alias("n_words"),
                             F.array().cast("array<struct<first:long,last:long>>").alias("spans"),
                             F.array().cast("array<string>").alias("item_ids"))
    for part in range(parts):
        rows = items.filter(F.pmod(F.xxhash64("item_id"), F.lit(parts)) == part).collect()
        index = ItemWindows([tuple(r) for r in rows])
        index.order_by_rarity(_counts(documents, index.vocabulary))
        kept = ["doc_id"] if part == parts - 1 else ["doc_id", "text"]
        schema = "".join(f"{c} {kind if c == 'doc_id' else 'string'}, " for c in kept) + "n_words long, " + state
        found = found.mapInArrow(_finder(spark.sparkContext.broadcast(index), kept), schema)
    return found


def _finder(shared, kept: list[str]):
    spans_type = pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64())]))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = shared.value
        for batch in batches:
            n_words = np.zeros(batch.num_rows, np.int64)
            spans, items = batch.column("spans").to_pylist(), batch.column("item_ids").to_pylist()
            for block in blocks(batch.column("text")):
                block = block.lowered()
                words = runs(block, ALPHANUMERIC)
                n_words[block.first : block.first + len(words.counts)] = words.counts
                values = span_hashes(prefix_hashes(block.data), words.starts, words.ends)
                starts, windows = index.find(values, words.offsets)
                text = np.searchsorted(words.offsets, starts, "right") - 1
                for row in np.unique(text).tolist():
                    mine, k = text == row, block.first + row
                    own = starts[mine] - words.offsets[row]
                    added = zip(own.tolist(), (own + index.lengths[windows[mine]]).tolist(), strict=True)
                    spans[k] = merged([(s["first"], s["last"]) for s in spans[k]] + list(added))
                    owners = np.concatenate([index.owners[index.owner_offsets[w] : index.owner_offsets[w + 1]]
                                             for w in np.unique(windows[mine])])
                    items[k] = sorted({*items[k], *(index.items[i] for i in np.unique(owners))})
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in kept), pa.array(n_words), pa.array(spans, spans_type),
                 pa.array(items, pa.list_(pa.string()))], names=[*kept, "n_words", "spans", "item_ids"])

    return find


def merged(spans: list[tuple[int, int]]) -> list[dict]:
    """Overlapping or touching spans joined."""
    out: list[dict] = []
    for first, last in sorted(spans):
        if out and first <= out[-1]["last"]:
            out[-1]["last"] = max(out[-1]["last"], last)
        else:
            out.append({"first": first, "last": last})
    return out


def contamination(documents: DataFrame, items: DataFrame) -> DataFrame:
    """Per document: words, words hit, items found and their digest, and the verdict (a twentieth of the words hit)."""
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda total, span: total + span["last"] - span["first"])
    return (find_items(documents, items).withColumn("n_hit", hit)
            .select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                    F.sha2(F.array_join("item_ids", ",").cast("binary"), 256).alias("items_sha256"),
                    ((F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))).alias("contaminated")))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Judge all stored documents against the stored benchmark items."""
    return contamination(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
