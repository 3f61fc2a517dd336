"""Token files: the ids of each document, compressed on its own with a dictionary shared by the whole corpus.

A short document alone has too little repetition to compress well. A Zstandard dictionary trained on the serialized ids
of sample documents supplies it, and each document can still be read without its neighbours.

A file holds one compressed frame per document, then an index, then a footer:

    frames | ids per document, int64 each | frame ends, int64 each | dictionary SHA-256, 32 bytes
    | documents, int64 | bytes per id, int64 | b"STAYTOK1"

Numbers are little-endian. The dictionary lies beside the files as `dictionary`, and the table `manifest` lists the
files that belong to the set, in order, with the number of documents and ids before each. Files that a lost or repeated
task left behind are in no manifest and are never read.
"""

from __future__ import annotations

import hashlib
import os
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staylake.llm.tokens import encoder
from staylake.sources.storage import work_dir

MAGIC = b"STAYTOK1"
#: Sample documents for the dictionary, each of at most this many characters: it serves short documents.
SAMPLES, SAMPLE_CHARS, DICTIONARY_BYTES = 2_000, 16_384, 65_536
#: A task starts a new file after this many documents or compressed bytes.
FILE_DOCUMENTS, FILE_BYTES = 200_000, 256 << 20


def _open(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path) if "://" in path or path.startswith("file:") else (fs.LocalFileSystem(), path)


def _uri(path: str) -> str:
    """Hadoop writes local paths as `file:/folder`; Arrow wants `file:///folder`."""
    return "file:///" + path[5:].lstrip("/") if path.startswith("file:") else path


def train_dictionary(samples: list[bytes]) -> bytes:
    """A Zstandard dictionary; with too few samples to train on, their bytes themselves, or nothing."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except (zstandard.ZstdError, ValueError):
        joined = b"".join(samples)[-DICTIONARY_BYTES:]
        return joined if len(joined) >= 8 else b""


def _dictionary(data: bytes) -> zstandard.ZstdCompressionDict | None:
    return zstandard.ZstdCompressionDict(data) if data else None


class TokenFileWriter:
    """Writes documents' ids one after another to a file."""

    def __init__(self, path: str, dictionary: bytes, id_bytes: int):
        files, name = _open(path)
        self._out = files.open_output_stream(name)
        self._compressor = zstandard.ZstdCompressor(level=3, dict_data=_dictionary(dictionary))
        self._hash, self._id_bytes = hashlib.sha256(dictionary).digest(), id_bytes
        self.lengths: list[int] = []
        self.ends: list[int] = []
        self.size = 0

    def add(self, ids: np.ndarray) -> None:
        frame = self._compressor.compress(ids.astype(f"<u{self._id_bytes}").tobytes())
        self._out.write(frame)
        self.size += len(frame)
        self.lengths.append(len(ids))
        self.ends.append(self.size)

    def close(self) -> None:
        for numbers in (self.lengths, self.ends):
            self._out.write(np.array(numbers, "<i8").tobytes())
        self._out.write(self._hash + np.array([len(self.ends), self._id_bytes], "<i8").tobytes() + MAGIC)
        self._out.close()


class TokenFile:
    """Random access to the documents of a file; reads the index and the frames asked for, nothing else."""

    def __init__(self, path: str, dictionary: bytes):
        files, name = _open(path)
        self._file = files.open_input_file(name)
        size = self._file.size()
        footer = self._file.read_at(56, size - 56)
        if footer[48:] != MAGIC:
            raise ValueError(f"{path} is not a token file")
        if footer[:32] != hashlib.sha256(dictionary).digest():
            raise ValueError(f"{path} was written with another dictionary")
        count, id_bytes = np.frombuffer(footer[32:48], "<i8").tolist()
        index = np.frombuffer(self._file.read_at(16 * count, size - 56 - 16 * count), "<i8")
        self.lengths, self._ends = index[:count], index[count:]
        self._type = f"<u{id_bytes}"
        self._decompressor = zstandard.ZstdDecompressor(dict_data=_dictionary(dictionary))

    def __len__(self) -> int:
        return len(self.lengths)

    def __getitem__(self, i: int) -> np.ndarray:
        begin = int(self._ends[i - 1]) if i else 0
        frame = self._file.read_at(int(self._ends[i]) - begin, begin)
        return np.frombuffer(self._decompressor.decompress(frame), self._type)


def write_token_files(documents: DataFrame, location: str, tokenizer: str, end_id: int = 0) -> None:
    """Encode (`doc_id`, `text`), append `end_id` to each, and write all in ascending doc_id order to `location`.

    Null reads as the empty text; null ids come first, and equal ids keep all their rows, ordered by text. An empty
    table gives an empty manifest. Ids take two bytes each if the vocabulary allows it, else four.
    """
    spark = documents.sparkSession
    location = _uri(location)
    documents = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    ids_of = encoder(tokenizer)
    id_bytes = 2 if ids_of.size <= 1 << 16 else 4
    short = documents.filter(F.length("text") <= SAMPLE_CHARS)
    sample = short.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLES)
    short = short.join(F.broadcast(sample), "doc_id").dropDuplicates(["doc_id"])
    dictionary = train_dictionary([np.frombuffer(ids_of.encode(r.text) + end_id.to_bytes(4, "little"), "<u4")
                                   .astype(f"<u{id_bytes}").tobytes() for r in short.collect()])
    files, folder = _open(location)
    files.create_dir(folder)
    with files.open_output_stream(f"{folder}/dictionary") as out:
        out.write(dictionary)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of, end = encoder(tokenizer), end_id.to_bytes(4, "little")
        part, sequence, writer, ids = TaskContext.get().partitionId(), 0, None, []

        def closed() -> pa.RecordBatch:
            writer.close()
            return pa.RecordBatch.from_pydict({
                "part": pa.array([part], pa.int32()), "sequence": pa.array([sequence], pa.int32()), "file": [name],
                "documents": [len(writer.lengths)], "ids": [sum(writer.lengths)], "doc_ids": [ids]}, schema)

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                if writer is None:
                    name = f"{part:06d}-{sequence:04d}-{uuid.uuid4().hex}.tokens"
                    writer = TokenFileWriter(f"{location}/{name}", dictionary, id_bytes)
                writer.add(np.frombuffer(ids_of.encode(text.as_py()) + end, "<u4"))
                ids.append(doc_id)
                if len(ids) >= FILE_DOCUMENTS or writer.size >= FILE_BYTES:
                    yield closed()
                    writer, ids, sequence = None, [], sequence + 1
        if writer is not None:
            yield closed()

    schema = pa.schema([("part", pa.int32()), ("sequence", pa.int32()), ("file", pa.string()), ("documents", pa.int64()),
                        ("ids", pa.int64()), ("doc_ids", pa.list_(pa.int64()))])
    written = (documents.withColumn("doc_id", F.col("doc_id").cast("long"))
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
               .mapInArrow(write, "part int, sequence int, file string, documents long, ids long, doc_ids array<long>"))
    written.write.parquet(f"{location}/written")
    stored = spark.read.parquet(f"{location}/written")
    before = Window.orderBy("part", "sequence").rowsBetween(Window.unboundedPreceding, -1)
    order = stored.select("file", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("ids_before"))
    stored.join(order, "file").select("file", "ids_before", "documents", "ids", "doc_ids").write.parquet(
        f"{location}/manifest")


def read_token_files(spark: SparkSession, location: str) -> DataFrame:
    """Every document of a set of token files: doc_id, start (ids of all documents before it), and its ids.

    `ids` is the array as little-endian unsigned 32-bit integers in bytes.
    """
    location = _uri(location)
    files, folder = _open(location)
    with files.open_input_stream(f"{folder}/dictionary") as source:
        dictionary = source.read()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                source = TokenFile(f"{location}/{row['file']}", dictionary)
                starts = row["ids_before"] + np.concatenate([[0], np.cumsum(source.lengths)[:-1]])
                for first in range(0, len(source), 500):
                    part = range(first, min(first + 500, len(source)))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(row["doc_ids"][first : first + 500], pa.int64()), pa.array(starts[first : first + 500]),
                         pa.array([source[i].astype("<u4").tobytes() for i in part], pa.binary())],
                        names=["doc_id", "start", "ids"])

    manifest = spark.read.parquet(f"{location}/manifest").select("file", "ids_before", "doc_ids")
    return manifest.repartition(F.col("file")).mapInArrow(read, "doc_id long, start long, ids binary")


def stored_tokens(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Write all stored documents to token files, read the files back, and describe each document's ids."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    location = work_dir(spark, "token-files")
    write_token_files(spark.read.parquet(f"{folder}/documents.parquet"), location, tokenizer)
    return read_token_files(spark, location).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
