"""Documents that share most of their word 5-grams, linked exactly by a prefix-tree join.

Two documents link when the Jaccard similarity of their sets of distinct 5-grams is at least 0.8. Then each also has at
least 80 % of its 5-grams in common with the other, and three steps follow from that:

1. Equal sets are one class; only one document of each takes part.
2. A document with over 20 % of its 5-grams in no other class has no partner and leaves. For long documents a fixed quarter
   of all possible 5-grams is enough to see this.
3. What is left is ordered by rarity. The rarest fifth of a set must meet the rarest fifth of a partner's, so documents
   that share one of those 5-grams belong to one neighbourhood, and all partners of a document are in its neighbourhood.

In each neighbourhood the sets are stored in a tree by their common order, frequent 5-grams first, so near copies run
along one branch. A document is compared with a whole branch at once, and leaves a subtree as soon as the lengths left
cannot reach the needed overlap, or when all sets below are already connected with it. A large neighbourhood is cut into
blocks, and each pair of blocks has a task of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylake.llm.broadcasts import broadcast_if_small
from staylake.llm.intervals import interval_tree
from staylake.llm.words import SPACED, blocks, mixed, prefix_hashes, runs, span_hashes, window_hashes
from staylake.operators.graph import star_components
from staylake.sources.storage import freeze

GRAM = 5
#: Sets above this size are first looked at by a quarter of their 5-grams.
LONG = 200
#: Most sets in one block of a neighbourhood.
BLOCK_SETS = 2_000


def linked(common: int, a: int, b: int) -> bool:
    """Whether sets of sizes a and b with `common` members in common have a Jaccard similarity of at least 0.8."""
    return 9 * common >= 4 * (a + b) and common > 0


def _gram_sets(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each block of texts its first row, the distinct sorted 5-gram hashes of all its texts, and their text."""
    for block in blocks(column):
        block = block.lowered()
        words = runs(block, SPACED)
        hashes = span_hashes(prefix_hashes(block.data), words.starts, words.ends)
        grams, at = window_hashes(hashes, words.offsets, GRAM)
        text = np.searchsorted(words.offsets, at, "right") - 1
        for size in range(1, GRAM):
            short = np.flatnonzero(words.counts == size)
            if len(short):
                whole, first = window_hashes(hashes, words.offsets, size)
                begins = np.isin(first, words.offsets[short])
                grams = np.concatenate([grams, whole[begins]])
                text = np.concatenate([text, np.searchsorted(words.offsets, first[begins], "right") - 1])
        order = np.lexsort((grams, text))
        grams, text = grams[order], text[order]
        new = np.ones(len(grams), bool)
        new[1:] = (grams[1:] != grams[:-1]) | (text[1:] != text[:-1])
        yield block.first, grams[new], text[new], len(words.counts)


def _set_hashes(grams: np.ndarray, text: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Size and hash of each text's set."""
    ends = np.searchsorted(text, np.arange(count + 1))
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed(grams))])
    return np.diff(ends), mixed(total[ends[1:]] - total[ends[:-1]]).view(np.int64)


def set_summaries(documents: DataFrame) -> DataFrame:
    """doc_id, n_shingles (size of the 5-gram set) and set_hash (equal for equal sets) of every document."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, keys = np.zeros(batch.num_rows, np.int64), np.zeros(batch.num_rows, np.int64)
            for first, grams, text, count in _gram_sets(batch.column(1)):
                sizes[first : first + count], keys[first : first + count] = _set_hashes(grams, text, count)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes), pa.array(keys)],
                                             names=["doc_id", "n_shingles", "set_hash"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, n_shingles long, set_hash long")


def grams_of(texts: DataFrame) -> DataFrame:
    """Rows (set_hash, n, gram) of the texts' 5-grams."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, grams, text, count in _gram_sets(batch.column(0)):
                sizes, keys = _set_hashes(grams, text, count)
                yield pa.RecordBatch.from_arrays([pa.array(keys[text]), pa.array(sizes[text]), pa.array(grams.view(np.int64))],
                                                 names=["set_hash", "n", "gram"])

    return texts.select("text").mapInArrow(run, "set_hash long, n long, gram long")


def sampled_grams(texts: DataFrame) -> DataFrame:
    """Rows (set_hash, gram, sampled): of long sets a quarter of the 5-grams, chosen by content, of short sets all.

    Partners may lie on both sides of the limit. Sets somewhat above it therefore give both, kept apart by another hash.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, grams, text, count in _gram_sets(batch.column(0)):
                sizes, keys = _set_hashes(grams, text, count)
                sampled = (sizes[text] > LONG) & (grams % np.uint64(4) == 0)
                whole = sizes[text] <= LONG * 5 // 4
                given = np.concatenate([mixed(grams[sampled]), grams[whole]])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys[np.concatenate([text[sampled], text[whole]])]), pa.array(given.view(np.int64)),
                     pa.array(np.arange(len(given)) < np.count_nonzero(sampled))], names=["set_hash", "gram", "sampled"])

    return texts.select("text").mapInArrow(run, "set_hash long, gram long, sampled boolean")


def partnered(documents: DataFrame, summaries: DataFrame) -> DataFrame:
    """One text of each set that may have a partner: those with few 5-grams that no other set has (step 2)."""
    alone = (sampled_grams(documents).groupBy("gram", "sampled")
             .agg(F.min("set_hash").alias("set_hash"), F.max("set_hash").alias("last"))
             .filter(F.col("set_hash") == F.col("last")).groupBy("set_hash")
             .agg(F.count_if("sampled").alias("sampled"), F.count_if(~F.col("sampled")).alias("whole")))
    few = [5 * F.coalesce(c, F.lit(0)) <= F.col("n_shingles") for c in ("sampled", "whole")]
    possible = ((F.col("n_shingles") > LONG) & few[0]) | ((F.col("n_shingles") <= LONG * 5 // 4) & few[1])
    sets = summaries.filter("n_shingles > 0").groupBy("set_hash", "n_shingles").agg(F.min("doc_id").alias("doc_id"))
    chosen = freeze(sets.join(alone, "set_hash", "left").filter(possible).select("doc_id").distinct())
    return documents.select("doc_id", "text").join(broadcast_if_small(chosen), "doc_id", "left_semi")


def shared_members(grams: DataFrame) -> DataFrame:
    """Sets (set_hash, n) with the members that others have too, rarest first (`members`), and the leading ones (`rare`).

    A set and its partner have a member in common among the rarest fifth of each. A set given twice lists its members
    twice, which only makes its leading part longer.
    """
    common = grams.groupBy("gram").agg(F.count(F.lit(1)).alias("df")).filter("df > 1")
    members = F.sort_array(F.collect_list(F.struct("df", "gram")))
    alone = F.col("n") - F.size("members")
    return (grams.join(common, "gram").groupBy("set_hash", "n").agg(members.alias("members"))
            .withColumn("lead", (F.floor(F.col("n") / 5) + 1 - alone).cast("int")).filter("lead > 0")
            .select("set_hash", "n", F.col("members.gram").alias("members"),
                    F.slice("members.gram", F.lit(1), F.col("lead")).alias("rare")))


class SetTree:
    """Sets in a prefix tree, each as a rising sequence of numbers, for finding which sets are connected."""

    def __init__(self, sets: list[np.ndarray], sizes: np.ndarray, members: int):
        order = sorted(range(len(sets)), key=lambda i: sets[i].astype(">u4").tobytes())
        self.order, self.sets, self.sizes, self.members = order, [sets[i] for i in order], sizes[order], members
        self.component = np.arange(len(sets))
        shared = [0] * len(sets)
        for k in range(1, len(sets)):
            a, b = self.sets[k - 1], self.sets[k]
            n = min(len(a), len(b))
            differ = np.flatnonzero(a[:n] != b[:n])
            shared[k] = int(differ[0]) if len(differ) else n
        self.root, _ = interval_tree(shared)

    def connect(self, i: int) -> list[int]:
        """Sets that link with set i and were not yet connected with it."""
        own, size, found = self.sets[i], int(self.sizes[i]), []
        mine = np.zeros(self.members, np.uint8)
        mine[own] = 1

        def below(low: int, high: int, path: np.ndarray, above: int, depth: int, overlap: int) -> int | None:
            """Overlap with the path down to `depth`, or None if no set of the subtree can still be of use."""
            sizes = self.sizes[low:high]
            least = max(int(sizes.min()), -(-4 * size // 5))
            if least > sizes.max() or 4 * least > 5 * size or (self.component[low:high] == self.component[i]).all():
                return None
            overlap += int(np.count_nonzero(mine[path[above:depth]]))
            left = len(own) - (int(np.searchsorted(own, path[depth - 1], "right")) if depth else 0)
            return overlap if 9 * (overlap + left) >= 4 * (size + least) else None

        pending = [(self.root, 0, 0)]
        while pending:
            node, above, overlap = pending.pop()
            overlap = below(node.low, node.high, self.sets[node.low], above, node.depth, overlap)
            if overlap is None:
                continue
            pending.extend((one, node.depth, overlap) for one in node.inner)
            for k in node.alone():
                common = below(k, k + 1, self.sets[k], node.depth, len(self.sets[k]), overlap)
                if common is not None and linked(common, size, int(self.sizes[k])):
                    self.component[self.component == self.component[k]] = self.component[i]
                    found.append(k)
        return found


def connect_sets(grams: list[np.ndarray], sizes: np.ndarray) -> list[tuple[int, int]]:
    """Links that connect the given sets as all their links would. Sets may leave out members that no other has."""
    vocabulary, members, counts = np.unique(np.concatenate(grams), return_inverse=True, return_counts=True)
    # Frequent members first: near copies then share long beginnings.
    rank = np.empty(len(vocabulary), np.int64)
    rank[np.argsort(-counts, kind="stable")] = np.arange(len(vocabulary))
    ends = np.cumsum([len(g) for g in grams])
    tree = SetTree([np.unique(part) for part in np.split(rank[members], ends[:-1])], sizes, len(vocabulary))
    return [(tree.order[i], tree.order[k]) for i in range(len(grams)) for k in tree.connect(i)]


def links(sets: DataFrame) -> DataFrame:
    """Links (src, dst) between set hashes that connect all sets of `shared_members` as their full links would."""
    rare = sets.select("set_hash", F.explode("rare").alias("gram"))
    nearest = rare.groupBy("gram").agg(F.min("set_hash").alias("dst"), F.max("set_hash").alias("last")).filter("dst < last")
    edges = rare.join(nearest, "gram").select(F.col("set_hash").alias("src"), "dst").distinct()
    near = freeze(star_components(edges).select(F.col("node").alias("set_hash"), F.col("label").alias("near")))
    blocks_of = near.groupBy("near").agg(F.ceil(F.count(F.lit(1)) / BLOCK_SETS).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("set_hash"), F.col("blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    # Every pair of blocks meets in the task (smaller block, larger block).
    dealt = (sets.select("set_hash", "n", "members").join(near.join(blocks_of, "near"), "set_hash")
             .withColumn("block", block).withColumn("other", other)
             .withColumn("a", F.least("block", "other")).withColumn("b", F.greatest("block", "other")))

    def connect(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("set_hash", ignore_index=True)
        found = connect_sets(list(rows["members"]), rows["n"].to_numpy()) if len(rows) > 1 else []
        keys = rows["set_hash"].to_numpy()
        return pd.DataFrame({"src": [keys[i] for i, _ in found], "dst": [keys[k] for _, k in found]}, dtype="int64")

    return dealt.select("near", "a", "b", "set_hash", "n", "members").groupBy("near", "a", "b").applyInPandas(
        connect, "src long, dst long")


def similar_groups(documents: DataFrame) -> DataFrame:
    """Groups of documents connected by links: doc_id, n_shingles, component_id (the smallest doc_id of the group).

    `documents` has doc_id (a whole number) and text; other columns are ignored. Words end at ASCII white space and A-Z
    count as lower case. A text of fewer than five words is one 5-gram of all its words. Null and wordless texts have no
    5-gram and are groups of their own, also if there are several. Equal rows are kept. An empty table gives no rows.
    """
    summaries = freeze(set_summaries(documents))
    sets = freeze(shared_members(grams_of(partnered(documents, summaries))))
    groups = star_components(links(sets)).select(F.col("node").alias("set_hash"), F.col("label").alias("group"))
    placed = (summaries.filter("n_shingles > 0").join(groups, "set_hash", "left")
              .select("doc_id", "n_shingles", F.coalesce("group", "set_hash").alias("group")))
    least = placed.groupBy("group").agg(F.min("doc_id").alias("component_id"))
    empty = summaries.filter("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return placed.join(least, "group").select("doc_id", "n_shingles", "component_id").unionByName(empty)


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near copies among all stored documents."""
    return similar_groups(spark.read.parquet(f"{folder}/documents.parquet"))
