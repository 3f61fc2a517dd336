"""Passages that occur more than once in a corpus, found with common-prefix intervals of a sparse suffix array.

A suffix array of every position of a large corpus is too big, and not needed for long repeats. Positions are chosen by
content: the start of the 64-byte string with the least hash in every window of a passage's length. Two copies of a
passage then have a chosen position in common, however they are placed.

1. Chosen positions whose 64-byte string occurs once lead nowhere and are dropped.
2. The others bring what can matter of their text: as much to the left and right as a passage around them can reach.
3. Positions with equal strings meet. Sorted by the text to their right they are a suffix array; one scan of its common
   prefixes with a stack gives the tree of intervals, each a group of occurrences that go on alike for a length. Within an
   interval the texts to the left are compared. An interval is a maximal repeat if they differ where they leave it, and
   each occurrence is covered as far as its best partner agrees on both sides.

Equal documents are looked at once, and so are equal surroundings of a position, so large groups of copies stay small.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from staylake.llm.broadcasts import broadcast_if_small
from staylake.llm.intervals import interval_tree
from staylake.llm.words import SPACED, blocks, prefix_hashes, runs, span_hashes
from staylake.sources.storage import freeze

#: Bytes of a passage, and of the strings that choose positions.
PASSAGE, SEED = 400, 64
#: Characters that stand for a word where passages are counted in words.
CODE = 8
WORD = re.compile(rb"[^\x20\x09-\x0D]+")
SPANS = pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64())]))
#: Chosen positions that one call of the comparison takes, on average.
SEEDS_PER_CALL = 5_000
_HIGHEST = np.uint64(2**64 - 1)


def seeds_of(data: np.ndarray) -> np.ndarray:
    """A value for every SEED-byte string, fixed by its bytes; strings that repeat themselves get the highest values.

    Runs of one word would otherwise have a least value at every word.
    """
    sums = prefix_hashes(data)
    starts = np.arange(max(0, len(data) - SEED + 1))
    half = span_hashes(sums, np.arange(max(0, len(data) - SEED // 2 + 1)), np.arange(SEED // 2, len(data) + 1)).astype(np.uint32)
    periodic = np.zeros(len(starts), bool)
    for period in range(1, SEED // 2 + 1):
        periodic |= half[: len(starts)] == half[period : period + len(starts)]
    return span_hashes(sums, starts, starts + SEED) >> np.uint64(1) | periodic.astype(np.uint64) << np.uint64(63)


def _sliding(values: np.ndarray, size: int, best: np.ufunc, worst: np.uint64) -> np.ndarray:
    """Least or greatest of every `size` consecutive values."""
    padded = np.full(-(-len(values) // size) * size, worst)
    padded[: len(values)] = values
    parts = padded.reshape(-1, size)
    forward = best.accumulate(parts, axis=1).ravel()
    backward = best.accumulate(parts[:, ::-1], axis=1)[:, ::-1].ravel()
    return best(backward[: len(values) - size + 1], forward[size - 1 : len(values)])


def least_in_windows(values: np.ndarray, size: int) -> np.ndarray:
    """Places that hold the least value of at least one window of `size` consecutive values."""
    if len(values) < size:
        return np.zeros(0, np.int64)
    least = _sliding(values, size, np.minimum, _HIGHEST)
    around = np.concatenate([np.zeros(size - 1, np.uint64), least, np.zeros(size - 1, np.uint64)])
    return np.flatnonzero(_sliding(around, size, np.maximum, np.uint64(0)) == values)


def thinned(at: np.ndarray, seeds: np.ndarray, passage: int) -> np.ndarray:
    """Chosen positions `at` with their `seeds`, without most of those in the middle of long stretches that repeat themselves.

    In a line of one character, every position is chosen. Two passages from its ends all their surroundings are equal, so
    there one position in half a passage still marks every byte. Near the ends all stay, for passages that go on past them.
    """
    if not len(at):
        return at
    new = np.concatenate([[True], (np.diff(seeds.view(np.int64)) != 0) | (np.diff(at) > SEED // 2)])
    begins = np.flatnonzero(new)
    stretch = np.cumsum(new) - 1
    first, last = at[begins][stretch], at[np.append(begins[1:], len(at)) - 1][stretch]
    middle = (at - first > 2 * passage) & (last - at > 2 * passage)
    cell = at // (passage // 2)
    return at[~middle | (np.diff(cell, prepend=-1) != 0)]


def chosen_positions(texts: DataFrame, passage: int) -> DataFrame:
    """Rows (text_key, position, seed) of the chosen positions of every text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column(1).to_numpy()
            for block in blocks(batch.column(0)):
                seeds = seeds_of(block.data)
                for k in np.flatnonzero(np.diff(block.offsets) >= passage).tolist():
                    begin, end = int(block.offsets[k]), int(block.offsets[k + 1])
                    own = seeds[begin : end - SEED + 1]
                    at = least_in_windows(own, passage - SEED + 1)
                    at = thinned(at, own[at], passage)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(at), keys[block.first + k])), pa.array(at), pa.array(own[at].view(np.int64))],
                        names=["text_key", "position", "seed"])

    return texts.select("text", "text_key").mapInArrow(run, "text_key long, position long, seed long")


def surroundings(texts: DataFrame, passage: int) -> DataFrame:
    """Rows (seed, text_key, position, left, right) for `texts` (text_key, text, places).

    `left` is read backwards from the position, `right` onwards from it, each as far as a passage around the position can
    reach.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 200):
                part = batch.slice(first, 200)
                out: dict[str, list] = {"seed": [], "text_key": [], "position": [], "left": [], "right": []}
                for key, text, places in zip(*(c.to_pylist() for c in part.columns), strict=True):
                    data = text.encode()
                    for place in places:
                        at = place["position"]
                        out["seed"].append(place["seed"])
                        out["text_key"].append(key)
                        out["position"].append(at)
                        out["left"].append(data[max(0, at - passage + SEED) : at][::-1])
                        out["right"].append(data[at : at + passage])
                yield pa.RecordBatch.from_pydict(out, schema)

    schema = pa.schema([("seed", pa.int64()), ("text_key", pa.int64()), ("position", pa.int64()), ("left", pa.binary()),
                        ("right", pa.binary())])
    return texts.select("text_key", "text", "places").mapInArrow(
        run, "seed long, text_key long, position long, left binary, right binary")


def agreement(a: bytes, b: bytes) -> int:
    """How many leading bytes two strings share."""
    n = min(len(a), len(b))
    if a[:n] == b[:n]:
        return n
    low, high = 0, n
    while high - low > 1:
        middle = (low + high) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle
    return low


def maximal_repeats(lefts: list[bytes], rights: list[bytes], passage: int) -> Iterator[tuple[int, int, np.ndarray, list[int]]]:
    """Maximal repeats around a string that all occurrences share: (to the left, to the right, occurrences, closest).

    `lefts` are read backwards. A repeat is at least `passage` bytes long, occurs twice or more, and cannot be longer on
    either side without losing an occurrence. Occurrences are places in the given lists, and each group is complete;
    `closest` are those that agree with no other occurrence any further to the left.
    """
    order = np.array(sorted(range(len(rights)), key=rights.__getitem__))
    shared = [0] + [agreement(rights[a], rights[b]) for a, b in zip(order[:-1], order[1:], strict=True)]
    for interval in interval_tree(shared)[1]:
        if interval.high - interval.low < 2 or not interval.depth:
            continue
        # The part of the interval in which each occurrence goes on: a repeat that stays in one part could be longer.
        part = -1 - np.arange(len(order))
        for number, inner in enumerate(interval.inner):
            part[order[inner.low : inner.high]] = number
        members = np.array(sorted(order[interval.low : interval.high].tolist(), key=lefts.__getitem__))
        alike = [0] + [agreement(lefts[a], lefts[b]) for a, b in zip(members[:-1], members[1:], strict=True)]
        for group in interval_tree(alike)[1]:
            places = members[group.low : group.high]
            if group.inner and group.inner[0].high - group.inner[0].low == len(places):
                continue  # all go on alike to the left
            if len(places) > 1 and group.depth + interval.depth >= passage and (part[places] != part[places[0]]).any():
                yield group.depth, interval.depth, places, members[group.alone()].tolist()


class _Least:
    """Least values of ranges of an array, from tables of doubling width."""

    def __init__(self, values: np.ndarray):
        self._tables = [values]
        while 2 ** len(self._tables) <= len(values):
            last, half = self._tables[-1], 2 ** (len(self._tables) - 1)
            self._tables.append(np.minimum(last[:-half], last[half:]))

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        out = np.empty(len(starts), np.int64)
        level = np.frexp(ends - starts)[1] - 1
        for one in np.unique(level).tolist():
            at, table = level == one, self._tables[one]
            out[at] = np.minimum(table[starts[at]], table[ends[at] - 2**one])
        return out


def covered(lefts: list[bytes], rights: list[bytes], passage: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Stretches of occurrences that another one repeats: (occurrence, bytes to the left, bytes to the right).

    These are the ends of all `maximal_repeats`, but only the furthest for each occurrence: of the occurrences that go on
    alike to the right, the closest to the left is next to it in the order of the texts to the left.
    """
    order = np.array(sorted(range(len(rights)), key=rights.__getitem__))
    by_left = np.array(sorted(range(len(lefts)), key=lefts.__getitem__))
    rank = np.empty(len(order), np.int64)
    rank[by_left] = np.arange(len(order))
    least = _Least(np.array([0] + [agreement(lefts[a], lefts[b]) for a, b in zip(by_left[:-1], by_left[1:], strict=True)]))
    shared = [0] + [agreement(rights[a], rights[b]) for a, b in zip(order[:-1], order[1:], strict=True)]
    furthest, found = np.full(len(order), -1), []
    for interval in interval_tree(shared)[1]:  # inner ones first: they reach further to the right
        if interval.high - interval.low > 1 and interval.depth:
            ranks = np.sort(rank[order[interval.low : interval.high]])
            alike = np.concatenate([[0], least(ranks[:-1] + 1, ranks[1:] + 1), [0]])
            left, who = np.maximum(alike[:-1], alike[1:]), by_left[ranks]
            new = (left > furthest[who]) & (left + interval.depth >= passage)
            found.append((who[new], left[new], np.full(int(new.sum()), interval.depth)))
            furthest[who] = np.maximum(furthest[who], left)
    empty = np.zeros(0, np.int64)
    return tuple(np.concatenate(column) for column in zip((empty, empty, empty), *found, strict=True))


def repeated_spans(texts: DataFrame, passage: int = PASSAGE) -> DataFrame:
    """Rows (text_key, spans): where `texts` (text_key, text; no text twice) have bytes of a repeated passage.

    A passage is any string of `passage` bytes that starts at two places. Spans are [first, last) in bytes, in order and
    apart. Texts without any are left out.
    """
    chosen = freeze(chosen_positions(texts, passage))
    again = chosen.groupBy("seed").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("seed")
    places = freeze(chosen.join(again, "seed").groupBy("text_key")
                    .agg(F.collect_list(F.struct("position", "seed")).alias("places")))
    around = surroundings(texts.join(places, "text_key"), passage)
    around = around.withColumn("alike", F.xxhash64("left", "right"))
    # Equal surroundings repeat each other entirely, so one of them is compared with the others.
    kinds = around.groupBy("seed", "alike").agg(F.first("left").alias("left"), F.first("right").alias("right"),
                                                F.count(F.lit(1)).alias("n"))

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["seed", "alike"], ignore_index=True)
        lefts, rights, many = list(rows["left"]), list(rows["right"]), rows["n"].to_numpy() > 1
        ends = np.flatnonzero(np.diff(rows["seed"], append=rows["seed"].iloc[-1] - 1)) + 1
        whole = np.array([len(a) + len(b) >= passage for a, b in zip(lefts, rights, strict=True)]) & many
        who = [np.flatnonzero(whole)]
        to_left = [np.array([len(lefts[k]) for k in who[0]], np.int64)]
        to_right = [np.array([len(rights[k]) for k in who[0]], np.int64)]
        for first, last in zip([0, *ends[:-1].tolist()], ends.tolist(), strict=True):
            if last - first > 1:
                one, left, right = covered(lefts[first:last], rights[first:last], passage)
                rest = ~whole[first + one]
                for column, values in ((who, first + one), (to_left, left), (to_right, right)):
                    column.append(values[rest])
        at = np.concatenate(who)
        return pd.DataFrame({"seed": rows["seed"].to_numpy()[at], "alike": rows["alike"].to_numpy()[at],
                             "to_left": np.concatenate(to_left), "to_right": np.concatenate(to_right)})

    # Many seeds share a task's call; all occurrences of a seed are in one.
    calls = places.agg(F.sum(F.size("places"))).first()[0] or 0
    call = F.pmod(F.xxhash64("seed"), F.lit(int(calls) // SEEDS_PER_CALL + 1)).alias("call")
    # Not stored: within one plan the texts are shuffled once for both uses of `around`.
    stretches = kinds.groupBy(call).applyInPandas(compare, "seed long, alike long, to_left long, to_right long")
    spans = (around.select("seed", "alike", "text_key", "position").join(stretches, ["seed", "alike"])
             .select("text_key", F.struct((F.col("position") - F.col("to_left")).alias("first"),
                                          (F.col("position") + F.col("to_right")).alias("last")).alias("span")))

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.set_column(1, "spans", pa.array([joined(one.as_py()) for one in batch.column(1)], SPANS))

    return spans.groupBy("text_key").agg(F.collect_set("span").alias("spans")).mapInArrow(
        join, "text_key long, spans array<struct<first: long, last: long>>")


def joined(spans: list[dict]) -> list[dict]:
    """Overlapping and touching spans as one, in order."""
    out: list[dict] = []
    for first, last in sorted((s["first"], s["last"]) for s in spans):
        if out and first <= out[-1]["last"]:
            out[-1]["last"] = max(out[-1]["last"], last)
        else:
            out.append({"first": first, "last": last})
    return out


def cut_out(documents: DataFrame, long_enough: Column, find: Callable[[DataFrame], DataFrame], as_text: bool = False,
            word: re.Pattern[bytes] | None = None) -> DataFrame:
    """All `documents` with `removed`, the byte spans that `find` gives for their texts, and `kept`, the bytes left.

    `find` gets the different texts (text_key, text) for which `long_enough`, a condition on `_text`, holds, and returns
    rows (text_key, spans). Its spans count bytes, or matches of `word` if that is given. Texts that are there twice go
    whole.
    """
    text = F.coalesce("text", F.lit(""))
    keyed = documents.withColumn("_text", text).withColumn("_key", F.xxhash64("_text"))
    keyed = keyed.withColumn("_id", F.xxhash64(*[F.col(f"`{c}`") for c in documents.columns if c != "text"]))
    copies = freeze(keyed.filter(long_enough).groupBy("_key")
                    .agg(F.min("_id").alias("_id"), F.count(F.lit(1)).alias("_copies")))
    once = keyed.join(broadcast_if_small(copies.select("_key", "_id")), ["_key", "_id"], "left_semi")
    spans = find(once.select(F.col("_key").alias("text_key"), F.col("_text").alias("text")))
    found = freeze(copies.join(spans.withColumnRenamed("text_key", "_key"), "_key", "left")
                   .filter("_copies > 1 or spans is not null").select("_key", (F.col("_copies") > 1).alias("_whole"),
                                                                            F.col("spans").alias("_spans")))
    rows = keyed.join(broadcast_if_small(found, F.sum(F.greatest(F.size("_spans"), F.lit(1)))), "_key", "left")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (whole.slice(first, 500) for whole in batches for first in range(0, whole.num_rows, 500)):
            kept, removed = [], []
            for given, whole, spans in zip(*(batch.column(c) for c in ("_text", "_whole", "_spans")), strict=True):
                data = given.as_py().encode()
                gone = [{"first": 0, "last": len(data)}] if whole.as_py() else spans.as_py() or []
                if word and gone and not whole.as_py():
                    at = [match.span() for match in word.finditer(data)]
                    gone = [{"first": at[span["first"]][0], "last": at[span["last"] - 1][1]} for span in gone]
                edges = [0, *(edge for span in gone for edge in (span["first"], span["last"])), len(data)]
                kept.append(b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)))
                removed.append(gone)
            columns = [batch.column(c) for c in others] + [pa.array(removed, SPANS),
                                                              pa.array([k.decode(errors="ignore") for k in kept]) if as_text
                                                              else pa.array(kept, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, names=[*others, "removed", "kept"])

    others = [c for c in documents.columns if c not in ("removed", "kept")]
    span = StructType().add("first", "long").add("last", "long")
    schema = StructType([documents.schema[c] for c in others]).add("removed", ArrayType(span)).add(
        "kept", "string" if as_text else "binary")
    return rows.select(*[F.col(f"`{c}`") for c in others], "_text", "_whole", "_spans").mapInArrow(cut, schema)


def remove_repeats(documents: DataFrame, passage: int = PASSAGE, as_text: bool = False) -> DataFrame:
    """All `documents` (doc_id, text and others) with `removed`, the spans of repeated passages, and `kept`, the bytes left.

    A byte goes if it lies in a string of `passage` bytes that also starts elsewhere, in the same document or another;
    all copies lose it. Texts are taken as UTF-8, so `kept` may have parts of characters at its
    cuts; with `as_text` it is a string without those. Null reads as empty and
    stays whole, as do texts shorter than a passage. Repeated rows count as copies of each other.
    """
    return cut_out(documents, F.octet_length("_text") >= passage, lambda texts: repeated_spans(texts, passage), as_text)


def coded_words(texts: DataFrame) -> DataFrame:
    """`texts` (text_key, text) with CODE characters for every word and nothing between them."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(1)):
                words = runs(block, SPACED)
                hashes = span_hashes(prefix_hashes(block.data), words.starts, words.ends)
                codes = ((hashes[:, None] >> np.arange(0, 6 * CODE, 6, dtype=np.uint64) & np.uint64(63)) + np.uint64(48)).astype(
                    np.uint8).tobytes().decode()
                ends = (words.offsets * CODE).tolist()
                coded = [codes[a:b] for a, b in zip(ends[:-1], ends[1:], strict=True)]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(block.first, len(coded)), pa.array(coded, pa.string())],
                                                 names=["text_key", "text"])

    return texts.select("text_key", "text").mapInArrow(run, "text_key long, text string")


def remove_repeated_words(documents: DataFrame, words: int, as_text: bool = False) -> DataFrame:
    """As `remove_repeats`, for passages of `words` words, however many bytes they have.

    Words end at white space, of which kind and amount do not count.
    """
    def find(texts: DataFrame) -> DataFrame:
        spans = F.transform("spans", lambda span: F.struct(F.ceil(span["first"] / CODE).alias("first"),
                                                           F.floor(span["last"] / CODE).alias("last")))
        return repeated_spans(coded_words(texts), words * CODE).select("text_key", spans.alias("spans"))

    enough = F.regexp_count("_text", F.lit(r"[^\x20\x09-\x0D]+")) >= words
    return cut_out(documents, enough, find, as_text, WORD)


def removal_report(found: DataFrame) -> DataFrame:
    """Sizes of what was removed from each document, and a digest of what is left."""
    size = F.aggregate("removed", F.lit(0).cast("long"), lambda total, span: total + span["last"] - span["first"])
    return found.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                        size.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"),
                        F.sha2("kept", 256).alias("kept_sha256"))


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every stored document lies in repeated passages of 400 bytes, and a digest of what is left."""
    return removal_report(remove_repeats(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")))
