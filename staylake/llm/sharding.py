"""Equal-sized shards of a corpus whose groups of rows must not be split.

Groups are packed by best-fit decreasing: taken by falling size, each enters the shard with the least room that still
holds it. The open shards stand in a balanced tree ordered by their remaining room.

A corpus holds too many groups for one task, so packing has two levels. Groups are dealt to cells by hash, and every
cell packs its own into small parcels. The parcels, whose number depends on the shard count and not on the corpus, are
then packed into the shards. A group larger than a parcel is a parcel of its own.
"""

from __future__ import annotations

from bisect import bisect_left, insort

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staylake.sources.storage import freeze

PARCELS_PER_SHARD = 500
GROUPS_PER_CELL = 50_000


class RoomTree:
    """Open bins by remaining room: sorted leaves under one sorted index, each leaf split when it grows too long."""

    def __init__(self, leaf_size: int = 512):
        self._leaf_size = leaf_size
        self._leaves: list[list[tuple[int, int]]] = []
        self._highest: list[tuple[int, int]] = []

    def add(self, room: int, number: int) -> None:
        if not self._leaves:
            self._leaves, self._highest = [[(room, number)]], [(room, number)]
            return
        k = min(bisect_left(self._highest, (room, number)), len(self._leaves) - 1)
        leaf = self._leaves[k]
        insort(leaf, (room, number))
        self._highest[k] = leaf[-1]
        if len(leaf) > self._leaf_size:
            half = len(leaf) // 2
            self._leaves[k : k + 1] = [leaf[:half], leaf[half:]]
            self._highest[k : k + 1] = [leaf[half - 1], leaf[-1]]

    def take(self, size: int) -> tuple[int, int] | None:
        """Remove and return (room, number) of the bin with the least room of at least `size`."""
        k = bisect_left(self._highest, (size, -1))
        if k == len(self._leaves):
            return None
        leaf = self._leaves[k]
        found = leaf.pop(bisect_left(leaf, (size, -1)))
        if leaf:
            self._highest[k] = leaf[-1]
        else:
            del self._leaves[k], self._highest[k]
        return found


def best_fit_decreasing(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """Bin number of every item; an item above the capacity gets a bin of its own."""
    bins = np.zeros(len(sizes), np.int64)
    open_bins, used = RoomTree(), 0
    for i in np.argsort(-np.asarray(sizes, np.int64), kind="stable").tolist():
        size = int(sizes[i])
        found = open_bins.take(size) if size <= capacity else None
        room, bins[i] = found or (max(capacity, size), used)
        used += found is None
        if room > size:
            open_bins.add(room - size, int(bins[i]))
    return bins


def equal_bins(sizes: np.ndarray, count: int) -> np.ndarray:
    """Pack items into `count` bins of nearly equal size: best-fit decreasing at the least capacity that needs no more.

    An item larger than its fair share of what is left takes a bin alone, so that the other bins stay equal.
    """
    sizes = np.asarray(sizes, np.int64)
    bins = np.zeros(len(sizes), np.int64)
    order, left, taken = np.argsort(-sizes, kind="stable"), int(sizes.sum()), 0
    while taken < min(count - 1, len(order)) and sizes[order[taken]] * (count - taken) >= left:
        bins[order[taken]] = taken
        left -= int(sizes[order[taken]])
        taken += 1
    rest, spare = order[taken:], count - taken
    if not len(rest):
        return bins
    low = max(-(-left // spare), int(sizes[rest[0]]))
    high = low + int(sizes[rest[0]])
    best = best_fit_decreasing(sizes[rest], high)
    while low < high:
        middle = (low + high) // 2
        found = best_fit_decreasing(sizes[rest], middle)
        if found.max() < spare:
            best, high = found, middle
        else:
            low = middle + 1
    bins[rest] = taken + best
    return bins


def shard_groups(groups: DataFrame, shards: int) -> DataFrame:
    """Shard of every group: `groups` has one row per group (`key`, `size`); returns (`key`, `shard` from 0)."""
    count, total = groups.agg(F.count(F.lit(1)), F.coalesce(F.sum("size"), F.lit(0))).first()
    cells = int(min(max(1, count // GROUPS_PER_CELL), shards * PARCELS_PER_SHARD // 2))
    parcel = max(1, int(total) // (shards * PARCELS_PER_SHARD))

    def pack(cell: pd.DataFrame) -> pd.DataFrame:
        cell = cell.sort_values("key", ignore_index=True)
        return cell.assign(parcel=best_fit_decreasing(cell["size"].to_numpy(), parcel))

    def deal(parcels: pd.DataFrame) -> pd.DataFrame:
        parcels = parcels.sort_values(["cell", "parcel"], ignore_index=True)
        return parcels.assign(shard=equal_bins(parcels["size"].to_numpy(), shards))[["cell", "parcel", "shard"]]

    packed = freeze(groups.select("key", F.col("size").cast("long").alias("size"),
                                  F.pmod(F.xxhash64("key"), F.lit(cells)).alias("cell"))
                    .groupBy("cell").applyInPandas(pack, "key long, size long, cell long, parcel long"))
    dealt = (packed.groupBy("cell", "parcel").agg(F.sum("size").alias("size"))
             .groupBy().applyInPandas(deal, "cell long, parcel long, shard int"))
    return packed.join(dealt, ["cell", "parcel"]).select("key", "shard")


def numbered_within(rows: DataFrame, group: str, name: str) -> DataFrame:
    """Number the rows of each group from 0 without gaps; a group may hold any share of the rows.

    Rows are numbered within the part of the group that each stored partition holds, after the rows of the partitions
    before it.
    """
    placed = freeze(rows.withColumn("_part", F.spark_partition_id()).withColumn("_at", F.monotonically_increasing_id()))
    before = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (placed.groupBy(group, "_part").agg(F.count(F.lit(1)).alias("_n"))
              .select(group, "_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before")))
    rank = F.row_number().over(Window.partitionBy(group, "_part").orderBy("_at"))
    return (placed.withColumn("_rank", rank).join(starts, [group, "_part"])
            .withColumn(name, F.col("_before") + F.col("_rank") - 1).drop("_part", "_at", "_rank", "_before"))


def shard_documents(documents: DataFrame, shards: int = 16) -> DataFrame:
    """Deal documents (`doc_id`, `text`) to shards of nearly equal bytes, copies of a text always together.

    Returns doc_id, size (bytes of the text and one more), text_crc32, shard and slot, the document's place in its
    shard from 0. A null text counts as no bytes; null and repeated ids are kept row by row; an empty table gives no
    rows. Other columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    rows = freeze(documents.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
                                   F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("key")))
    placed = shard_groups(rows.groupBy("key").agg(F.sum("size").alias("size")), shards)
    return numbered_within(rows.join(placed, "key").drop("key"), "shard", "slot")


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All stored documents in 16 shards of nearly equal bytes.

    `law` names what is kept equal. `grown_shard` is null: these shards are not meant to grow one at a time.
    """
    placed = shard_documents(spark.read.parquet(f"{folder}/documents.parquet"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))
