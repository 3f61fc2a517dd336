"""A Merkle manifest of a dataset: one digest for all documents, and short proofs for each.

Documents of a language are the leaves of a tree; every run of eight neighbours has a parent, whose digest covers theirs.
The languages' roots are in turn the leaves of the dataset's tree.

A tree is stored in aligned subtrees of up to `LEVELS` levels, one row each. Inside a row, digests have a van Emde Boas
layout: the tree is cut at half its height, first comes the upper half, then each subtree below it, all laid out in the
same way. A way from leaf to root thus stays within few short stretches of memory, whatever the size of a cache line.
Places are calculated (`address`), never stored. The roots of one tier of subtrees are the leaves of the next, so no task
holds more than one subtree.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staylake.llm.broadcasts import broadcast_if_small
from staylake.operators.ids import consecutive_ids
from staylake.sources.storage import freeze, work_dir

#: Children of a node, as a power of two: 2 ** 3.
BITS = 3
FAN = 1 << BITS
#: Levels of parents in a stored subtree, which has up to 4,096 leaves.
LEVELS = 4
COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def size(levels: int) -> int:
    """Nodes of a full tree with this many levels of nodes."""
    return (FAN**levels - 1) // (FAN - 1)


def address(depth: int, place: np.ndarray, levels: int) -> np.ndarray:
    """Where the nodes `place` of a depth (0 is the root) lie in the layout of a tree with `levels` levels of nodes."""
    if levels == 1:
        return np.zeros_like(place)
    upper = levels // 2
    if depth < upper:
        return address(depth, place, upper)
    below = BITS * (depth - upper)
    inner = address(depth - upper, place & ((1 << below) - 1), levels - upper)
    return size(upper) + (place >> below) * size(levels - upper) + inner


def lay_out(leaves: list[str], height: int) -> bytes:
    """The digests of a subtree with `height` levels of parents above its leaves; missing nodes are zeros."""
    nodes = np.zeros((size(height + 1), 32), np.uint8)
    row = leaves
    for depth in range(height, -1, -1):
        nodes[address(depth, np.arange(len(row)), height + 1)] = np.frombuffer(bytes.fromhex("".join(row)), np.uint8).reshape(-1, 32)
        row = [digest("".join(row[k : k + FAN])) for k in range(0, len(row), FAN)]
    return nodes.tobytes()


def siblings(nodes: bytes, height: int, count: int) -> list[list[tuple[str, str]]]:
    """For each of the `count` leaves of a subtree: digests left and right of its way up, level by level from below."""
    stored = np.frombuffer(nodes, np.uint8).reshape(-1, 32)
    ways: list[list[tuple[str, str]]] = [[] for _ in range(count)]
    for up in range(height):
        width = -(-count // FAN**up)
        row = stored[address(height - up, np.arange(width), height + 1)].tobytes().hex()
        beside = []
        for place in range(width):
            first = place - place % FAN
            beside.append((row[64 * first : 64 * place], row[64 * (place + 1) : 64 * min(first + FAN, width)]))
        for leaf, way in enumerate(ways):
            way.append(beside[leaf >> BITS * up])
    return ways


def fold(leaf: str, way: list[tuple[str, str]]) -> str:
    """The root that a leaf and the digests beside its way up lead to."""
    for before, after in way:
        leaf = digest(before + leaf + after)
    return leaf


WAY = "array<struct<before:string,after:string>>"
_WAY = pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())]))


def _steps(way: list[tuple[str, str]]) -> list[dict]:
    return [{"before": before, "after": after} for before, after in way]


def _pairs(way: list[dict] | None) -> list[tuple[str, str]]:
    return [(step["before"], step["after"]) for step in way or []]


def _subtrees(nodes: DataFrame) -> DataFrame:
    """Subtrees over nodes (tree, height, place, node): tree, height left above them, place, leaves, levels, digests."""
    def build(key: tuple, rows: pa.Table) -> pa.Table:
        height = rows["height"][0].as_py()
        levels = min(height, LEVELS)
        row = rows.sort_by("place")["node"].to_pylist()
        return pa.table({"tree": [key[0].as_py()], "height": pa.array([height - levels], pa.int32()), "place": [key[1].as_py()],
                         "leaves": pa.array([len(row)], pa.int32()), "levels": pa.array([levels], pa.int32()),
                         "digests": [lay_out(row, levels)]})

    block = F.shiftright("place", BITS * LEVELS).alias("block")
    return nodes.select("tree", "height", "place", "node", block).groupBy("tree", "block").applyInArrow(
        build, "tree long, height int, place long, leaves int, levels int, digests binary")


def build(nodes: DataFrame, location: str) -> tuple[list[DataFrame], DataFrame]:
    """Store the trees over numbered leaves (tree, place, node) at `location`: tiers from below, and (tree, root).

    `place` counts a tree's leaves from 0 without gaps.
    """
    spark = nodes.sparkSession
    counts = freeze(nodes.groupBy("tree").agg(F.count(F.lit(1)).alias("count")))
    height = sum((F.when(F.col("count") > FAN**k, 1).otherwise(0) for k in range(21)), F.lit(0)).cast("int")
    tallest = counts.agg(F.max(height)).first()[0] or 0
    nodes = nodes.join(broadcast_if_small(counts), "tree").withColumn("height", height)
    tiers = []
    for tier in range(max(1, -(-tallest // LEVELS))):
        _subtrees(nodes).write.parquet(f"{location}/{tier}")
        tiers.append(spark.read.parquet(f"{location}/{tier}"))
        top = F.lower(F.hex(F.substring("digests", 1, 32)))
        nodes = tiers[-1].select("tree", "height", "place", top.alias("node"))
    return tiers, nodes.select("tree", F.col("node").alias("root"))


def ways_down(tiers: list[DataFrame], above: DataFrame) -> DataFrame:
    """For each leaf of stored trees (tree, place): the digests beside its `way` up through its tree and what is `above`.

    `above` has the way up from each tree's root (tree, way).
    """
    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                own = siblings(row["digests"], row["levels"], row["leaves"])
                first = row["place"] << BITS * LEVELS
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["tree"]] * len(own), pa.int64()), pa.array(range(first, first + len(own)), pa.int64()),
                     pa.array([_steps(way) + row["way"] for way in own], _WAY)], names=["tree", "place", "way"])

    ways = above.select("tree", F.lit(0).cast("long").alias("place"), "way")
    for tier in reversed(tiers):
        ways = tier.join(ways, ["tree", "place"]).mapInArrow(spread, f"tree long, place long, way {WAY}")
    return ways


def leaf(columns: dict[str, Column]) -> Column:
    """A document's digest: each column as its length in bytes, a colon and its value, or `-` if it is null."""
    parts = [F.coalesce(F.concat(F.octet_length(value.cast("string")), F.lit(":"), value.cast("string")), F.lit("-"))
             for value in columns.values()]
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def prove(documents: DataFrame, received: dict[str, Column] | None = None, location: str | None = None) -> DataFrame:
    """Store a manifest of `documents` at `location`, and check the documents as received against it.

    `received` gives columns that may have changed since, as expressions over a row; without it nothing has changed.
    Returns doc_id, the digests `leaf`, `subroot` (its language's) and `root`, the `proof_sha256` of all digests beside
    the way from leaf to root, the `folded_root` that the received document leads to with them, and whether it is the
    root (`verified`).

    A language's documents are in order of doc_id, null first; equal ids, repeated rows too, are ordered by digest. Null
    is a language of its own, before all others. Null in any column differs from the empty text. An empty table has no
    root and no rows. Other columns are not covered.
    """
    spark = documents.sparkSession
    location = location or work_dir(spark, "manifest")
    columns = {name: F.col(name) for name in COLUMNS}
    hashed = documents.select("doc_id", "lang", leaf(columns).alias("leaf"), leaf({**columns, **(received or {})}).alias("got"))
    numbered = consecutive_ids(hashed, [F.col("lang"), F.col("doc_id"), F.col("leaf")], "number", F.lit(0))
    # A language's tree is named by the number of its first document, so trees are in order of language.
    first = freeze(numbered.groupBy("lang").agg(F.min("number").alias("tree")))
    leaves = (numbered.join(broadcast_if_small(first).withColumnRenamed("lang", "of"), F.col("lang").eqNullSafe(F.col("of")))
              .select("doc_id", "leaf", "got", "tree", (F.col("number") - F.col("tree")).alias("place")))
    tiers, roots = build(leaves.select("tree", "place", F.col("leaf").alias("node")), f"{location}/languages")
    ordered = consecutive_ids(roots, [F.col("tree")], "place", F.lit(0))
    upper, whole = build(ordered.select(F.lit(0).cast("long").alias("tree"), "place", F.col("root").alias("node")),
                         f"{location}/dataset")
    nothing = whole.select("tree", F.array().cast(WAY).alias("way"))
    above = ways_down(upper, nothing).drop("tree").join(ordered, "place").select("tree", "way", F.col("root").alias("subroot"))
    ways = ways_down(tiers[1:], above.select("tree", "way")) if len(tiers) > 1 else above.select(
        "tree", F.lit(0).cast("long").alias("place"), "way")
    root = whole.select(F.max("root")).first()[0]
    blocks = (tiers[0].join(ways, ["tree", "place"]).join(above.select("tree", "subroot"), "tree")
              .withColumn("root", F.lit(root).cast("string")).withColumnRenamed("place", "block"))
    leaves = leaves.withColumn("block", F.shiftright("place", BITS * LEVELS))
    return leaves.groupBy("tree", "block").cogroup(blocks.groupBy("tree", "block")).applyInArrow(
        _check, "doc_id " + documents.schema["doc_id"].dataType.simpleString() + ", leaf string, subroot string, root string, "
        "proof_sha256 string, folded_root string, verified boolean")


def _check(rows: pa.Table, block: pa.Table) -> pa.Table:
    """Proofs of the documents of one subtree, and the roots that they lead to as received."""
    rows, stored = rows.sort_by("place"), block.to_pylist()[0]
    above = _pairs(stored["way"])
    rest = "".join(before + after for before, after in above)
    proofs, folded = [], []
    for got, way in zip(rows["got"].to_pylist(), siblings(stored["digests"], stored["levels"], stored["leaves"]), strict=True):
        proofs.append(digest("".join(before + after for before, after in way) + rest))
        folded.append(fold(fold(got, way), above))
    return pa.table({"doc_id": rows["doc_id"], "leaf": rows["leaf"], "subroot": [stored["subroot"]] * len(rows),
                     "root": [stored["root"]] * len(rows), "proof_sha256": proofs, "folded_root": folded,
                     "verified": [root == stored["root"] for root in folded]})


def verified_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Check all stored documents against their manifest after a third of them lost their capital letters."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    changed = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0
    text = F.when(changed, F.translate("text", upper, upper.lower())).otherwise(F.col("text"))
    return prove(spark.read.parquet(f"{folder}/documents.parquet"), {"text": text})
