"""Training sequences of a fixed length, filled with whole documents as tightly as possible.

Packing is hierarchical. Pieces are dealt to tasks, and each task packs its own by best fit. Nearly full sequences are
done. Underfull ones go on as items of the next round, where fewer tasks merge them, until one task holds all that is
left or merging no longer helps. No task gets more than `items_per_task` items on average.
"""

from __future__ import annotations

import gc
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylake.llm.tokens import Encoder, encoder
from staylake.sources.storage import freeze

ROUND_SHRINKS_BY = 8
#: Words that a worker knows at a time where memory is short.
FEW_WORDS = 50_000


def best_fit(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Bin number of every item, longest first, each into the bin with the least room that holds it.

    Room is a small whole number, so the open bins are lists by room and one bit mask says which are not empty.
    """
    bins = np.zeros(len(lengths), np.int64)
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    filled_rooms, used = 0, 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        fitting = filled_rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            number = by_room[room].pop()
            if not by_room[room]:
                filled_rooms ^= 1 << room
        else:
            room, number = capacity, used
            used += 1
        bins[i] = number
        if room > length:
            by_room[room - length].append(number)
            filled_rooms |= 1 << (room - length)
    return bins


def pack(items: DataFrame, length: str, capacity: int, items_per_task: int = 100_000) -> DataFrame:
    """Place every item in a sequence of at most `capacity`, using as few sequences as best fit finds.

    `length` names a whole-number column between 1 and `capacity`. Returns the items with `sequence_id` (any unique
    number) and `offset` (where the item begins in its sequence; no gaps). An empty table gives no rows.
    """
    nearly_full = capacity - capacity // 128
    number = F.monotonically_increasing_id()
    bins = freeze(items.select(number.alias("sequence_id"), F.col(length).cast("int").alias("filled"),
                               F.array(F.struct(*[F.col(c) for c in items.columns])).alias("members")))
    schema = bins.schema

    def merge(table: pa.Table) -> pa.Table:
        table = table.select(["sequence_id", "filled", "members"]).sort_by("sequence_id")
        into = best_fit(table["filled"].to_numpy(), capacity)
        order = np.argsort(into, kind="stable")
        table = table.take(order)
        begins = np.flatnonzero(np.diff(into[order], prepend=-1))
        members = table["members"].combine_chunks()
        sizes = np.concatenate([[0], np.cumsum(members.value_lengths().to_numpy(zero_copy_only=False))])
        joined = pa.ListArray.from_arrays(pa.array(np.append(sizes[begins], sizes[-1]), pa.int32()), members.flatten(),
                                          type=members.type)
        filled = np.add.reduceat(table["filled"].to_numpy(), begins)
        return pa.table({"sequence_id": table["sequence_id"].to_numpy()[begins],
                         "filled": pa.array(filled, pa.int32()), "members": joined})

    done, count = [], bins.count()
    tasks = -(-count // items_per_task)
    while count:
        cell = F.pmod(F.xxhash64("sequence_id"), F.lit(tasks))
        merged = freeze(bins.groupBy(cell.alias("cell")).applyInArrow(merge, schema))
        if tasks == 1:
            done.append(merged)
            break
        bins = merged.filter(F.col("filled") < nearly_full)
        before, count = count, bins.count()
        fewer = max(tasks // ROUND_SHRINKS_BY, -(-count // items_per_task), 1)
        if fewer >= tasks and count > 0.99 * before:
            done.append(merged)
            break
        done.append(merged.filter(F.col("filled") >= nearly_full))
        tasks = min(fewer, tasks)
    placed = bins if not done else done[0]
    for more in done[1:]:
        placed = placed.unionByName(more)
    place = F.posexplode("members").alias("_place", "_item")
    lengths = F.transform("members", lambda m: m[length].cast("int"))
    before = F.aggregate(F.slice("_lengths", F.lit(1), F.col("_place")), F.lit(0), lambda a, b: a + b)
    return (placed.withColumn("_lengths", lengths).select("sequence_id", "_lengths", place)
            .select("_item.*", "sequence_id", before.cast("long").alias("offset")))


def token_pieces(documents: DataFrame, tokenizer: str, capacity: int, end_id: int = 0, keep_encoder: bool = True) -> DataFrame:
    """Encode each text, append `end_id`, and cut only what is longer than `capacity`.

    Returns doc_id, piece (from 0), start (ids of the document before the piece), length, ids_crc32 (of the ids as
    little-endian unsigned 32-bit integers) and ids (those bytes). Null reads as the empty text. Without `keep_encoder`,
    workers know fewer words at a time and forget them after each task, which takes more time and less memory.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of = encoder(tokenizer) if keep_encoder else Encoder(tokenizer, remembered=FEW_WORDS)
        end = end_id.to_bytes(4, "little")
        for batch in batches:
            for first in range(0, batch.num_rows, 500):
                part = batch.slice(first, 500)
                rows, pieces, starts, ids = [], [], [], []
                for row, text in enumerate(part.column(1).to_pylist()):
                    found = ids_of.encode(text or "") + end
                    for piece, at in enumerate(range(0, len(found), 4 * capacity)):
                        rows.append(row)
                        pieces.append(piece)
                        starts.append(at // 4)
                        ids.append(found[at : at + 4 * capacity])
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(rows, pa.int32())), pa.array(pieces, pa.int32()),
                     pa.array(starts, pa.int64()), pa.array([len(x) // 4 for x in ids], pa.int64()),
                     pa.array([zlib.crc32(x) for x in ids], pa.int64()), pa.array(ids, pa.binary())],
                    names=["doc_id", "piece", "start", "length", "ids_crc32", "ids"])
        del ids_of
        gc.collect()

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(
        encode, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long, ids binary")


def packed_sequences(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """All stored documents packed into sequences of at most 2,048 tokens, one row per piece."""
    return pack_documents(spark.read.parquet(f"{folder}/documents.parquet"), tokenizer)


def pack_documents(documents: DataFrame, tokenizer: str | None = None, capacity: int = 2048, keep_encoder: bool = True) -> DataFrame:
    """Pieces of the documents with the sequence and the offset where each lies.

    The token ids stay out of the packing; `token_pieces` gives them again by (doc_id, piece).
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack(token_pieces(documents, tokenizer, capacity, keep_encoder=keep_encoder).drop("ids"), "length", capacity)
