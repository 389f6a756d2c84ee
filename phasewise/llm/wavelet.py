"""Token ids in wavelet-matrix files: one compressed, searchable file per shard.

A shard holds the ids of consecutive documents as bit planes, the highest bit
first; below each plane the ids are dealt by that bit, zeros before ones. With
rank and select on the planes a reader gets the token at any place, counts a
token, or finds its occurrences, without decoding the shard.

File layout: ``WMTX``, the header's length (4 bytes, little-endian), a JSON
header, and the sections it names, each compressed with Zstandard: the document
table (Arrow stream: ``doc_id``, ``end``) and the planes, 8 ids a byte, lowest
bit first.

Rules: a null text is empty; each document ends with id 0, so an empty one has
one token; documents lie in ascending order of their id, null first, rows with
the same id in the order of their text; no documents make no file.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from phasewise.llm.tokens import encoder, read_vocabulary, slices, vocabulary_path
from phasewise.session import fresh_dir
from phasewise.sources.tables import read_table

MAGIC = b"WMTX"
# Tokens after which a shard is closed; a longer document makes a longer shard.
SHARD_TOKENS = 4_000_000
MANIFEST_SCHEMA = "part int, shard int, file string, documents long, tokens long"


class BitPlane:
    """Bits with constant-time rank and logarithmic select."""

    def __init__(self, packed: bytes, size: int):
        words = np.zeros(size // 64 + 1, "<u8")
        words.view(np.uint8)[: len(packed)] = np.frombuffer(packed, np.uint8)
        self.words, self.size = words, size
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(words), dtype=np.int64)])
        self.zeros = size - int(self.before[-1])

    def bits(self) -> np.ndarray:
        return np.unpackbits(self.words.view(np.uint8), count=self.size, bitorder="little").view(bool)

    def ones_before(self, i: np.ndarray) -> np.ndarray:
        """Rank: how many ones lie before place ``i``."""
        mask = (np.uint64(1) << (i & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[i >> 6] + np.bitwise_count(self.words[i >> 6] & mask)

    def place(self, k: np.ndarray, bit: bool) -> np.ndarray:
        """Select: the place of the ``k``-th (from 0) bit that equals ``bit``."""
        before = self.before if bit else np.arange(len(self.before)) * 64 - self.before
        word = np.searchsorted(before, k, "right") - 1
        own = np.unpackbits(self.words[word].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        seen = np.cumsum(own == bit, axis=1)
        return word * 64 + np.argmax(seen > (k - before[word])[:, None], axis=1)


class Shard:
    """One wavelet-matrix file."""

    def __init__(self, data: bytes):
        if data[:4] != MAGIC:
            raise ValueError("not a wavelet-matrix file")
        start = 8 + int.from_bytes(data[4:8], "little")
        head = json.loads(data[8:start])
        self.size = head["tokens"]
        sections = []
        for packed, size in head["sections"]:
            sections.append(pa.decompress(data[start : start + packed], size, "zstd", asbytes=True))
            start += packed
        with pa.ipc.open_stream(sections[0]) as stream:
            self.documents = stream.read_all().combine_chunks()
        self.planes = [BitPlane(s, self.size) for s in sections[1:]]

    @staticmethod
    def encode(doc_ids: pa.Array, ends: np.ndarray, tokens: np.ndarray) -> bytes:
        """The file of ``tokens``; document ``i`` ends before place ``ends[i]``."""
        sink = pa.BufferOutputStream()
        table = pa.table({"doc_id": doc_ids, "end": pa.array(ends, pa.int64())})
        with pa.ipc.new_stream(sink, table.schema) as stream:
            stream.write_table(table)
        sections = [sink.getvalue().to_pybytes()]
        width = max(1, int(tokens.max(initial=0)).bit_length())
        rest = tokens.astype(np.uint16 if width <= 16 else np.uint32)
        for bit in reversed(range(width)):
            plane = np.packbits((rest & rest.dtype.type(1 << bit)).astype(bool), bitorder="little")
            sections.append(plane.tobytes())
            # Arrow takes the packed bits as they are, and deals faster than an array of booleans.
            zeros, ones = (pa.Array.from_buffers(pa.bool_(), len(rest), [None, pa.py_buffer(p)]) for p in (~plane, plane))
            rest = np.concatenate([pa.array(rest).filter(kept).to_numpy() for kept in (zeros, ones)])
        packed = [pa.compress(s, "zstd", asbytes=True) for s in sections]
        sizes = [(len(p), len(s)) for p, s in zip(packed, sections)]
        head = json.dumps({"tokens": len(tokens), "sections": sizes}).encode()
        return b"".join([MAGIC, len(head).to_bytes(4, "little"), head, *packed])

    def tokens(self) -> np.ndarray:
        """All ids in text order."""
        out = np.zeros(self.size, np.uint16 if len(self.planes) <= 16 else np.uint32)
        for level, plane in enumerate(reversed(self.planes)):
            ones, dealt = plane.bits(), out
            out = np.empty_like(dealt)
            out[np.flatnonzero(~ones)] = dealt[: plane.zeros]
            out[np.flatnonzero(ones)] = dealt[plane.zeros :] | out.dtype.type(1 << level)
        return out.astype("<u4")

    def token_at(self, places: Iterable[int]) -> np.ndarray:
        """The ids at ``places``."""
        i = np.asarray(places, np.int64)
        out = np.zeros(len(i), np.int64)
        for plane in self.planes:
            ones = plane.ones_before(i)
            bit = plane.ones_before(i + 1) > ones
            out = out << 1 | bit
            i = np.where(bit, plane.zeros + ones, i - ones)
        return out

    def _range(self, token: int) -> tuple[int, int]:
        """Where the copies of ``token`` lie below the last plane."""
        span = np.array([0, self.size])
        if token >> len(self.planes):
            return 0, 0
        for level, plane in enumerate(self.planes, 1):
            ones = plane.ones_before(span)
            span = plane.zeros + ones if token >> len(self.planes) - level & 1 else span - ones
        return int(span[0]), int(span[1])

    def count(self, token: int) -> int:
        """How often ``token`` occurs."""
        start, end = self._range(token)
        return end - start

    def occurrences(self, token: int) -> np.ndarray:
        """The places of ``token``, ascending."""
        i = np.arange(*self._range(token))
        for level, plane in enumerate(reversed(self.planes)):
            bit = bool(token >> level & 1)
            i = plane.place(i - plane.zeros * bit, bit)
        return i


def write_shards(docs: DataFrame, folder: str, vocabulary: bytes, shard_tokens: int = SHARD_TOKENS) -> DataFrame:
    """Encode ``docs`` (``doc_id``, ``text``) into shard files below ``folder``; return their table.

    Documents are dealt by ranges of their id and sorted within each, and each
    task writes its files as it goes, so a task holds one shard. A file's name
    carries the task attempt, and only attempts that Spark counts get into the
    table: what a lost executor or a repeated task leaves behind is never read.
    """
    spark = docs.sparkSession

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(f"{root}/shards", recursive=True)
        task = TaskContext.get()
        ids, sizes, tokens, shard = [], [], [], 0

        def close() -> pa.RecordBatch:
            every = np.concatenate(tokens)
            name = f"{task.partitionId():06d}-{shard:06d}-{task.taskAttemptId()}.wm"
            with store.open_output_stream(f"{root}/shards/{name}") as out:
                out.write(Shard.encode(pa.concat_arrays(ids), np.cumsum(np.concatenate(sizes)), every))
            row = (task.partitionId(), shard, name, sum(map(len, sizes)), len(every))
            types = (pa.int32(), pa.int32(), pa.string(), pa.int64(), pa.int64())
            names = ["part", "shard", "file", "documents", "tokens"]
            return pa.record_batch([pa.array([v], t) for v, t in zip(row, types)], names)

        for batch in batches:
            for part in slices(batch, "text"):
                coded, ends = encoder(vocabulary).encode(part.column("text"))
                start = first = 0
                while first < len(ends):
                    room = shard_tokens - sum(map(len, tokens))
                    last = min(len(ends), int(np.searchsorted(ends, start + room, "left")) + 1)
                    ids.append(part.column("doc_id").slice(first, last - first))
                    sizes.append(np.diff(ends[first:last], prepend=start))
                    tokens.append(coded[start : ends[last - 1]])
                    start, first = ends[last - 1], last
                    if sum(map(len, tokens)) >= shard_tokens:
                        yield close()
                        ids, sizes, tokens, shard = [], [], [], shard + 1
        if tokens:
            yield close()

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(write, MANIFEST_SCHEMA).write.parquet(f"{folder}/manifest")
    return spark.read.schema(MANIFEST_SCHEMA).parquet(f"{folder}/manifest")


def read_shards(manifest: DataFrame, folder: str) -> DataFrame:
    """Per document of the shard files: where its ids start, how many they are, and their CRC-32.

    The starts before each task's shards come from the tasks' totals, one row a
    task; within a task, from its own shards.
    """
    tasks = manifest.groupBy("part").agg(F.sum("tokens").alias("of_task"))
    before = F.sum("of_task").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    tasks = tasks.select("part", F.coalesce(before, F.lit(0)).alias("task_start"))
    own = F.sum("tokens").over(Window.partitionBy("part").orderBy("shard")) - F.col("tokens")
    files = manifest.withColumn("own_start", own).join(tasks, "part")
    files = files.select("file", (F.col("task_start") + F.col("own_start")).alias("start"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for row in batch.to_pylist():
                with store.open_input_file(f"{root}/shards/{row['file']}") as f:
                    shard = Shard(f.read())
                ends = shard.documents["end"].to_numpy()
                starts = np.concatenate([[0], ends[:-1]])
                data = memoryview(shard.tokens()).cast("B")
                crcs = [zlib.crc32(data[4 * a : 4 * b]) for a, b in zip(starts.tolist(), ends.tolist())]
                for table in pa.table(
                    {
                        "doc_id": shard.documents["doc_id"].cast(pa.int64()),
                        "start": pa.array(starts + row["start"]),
                        "n_tokens": pa.array(ends - starts),
                        "ids_crc32": pa.array(crcs, pa.int64()),
                        "file": pa.array([row["file"]] * len(ends)),
                    }
                ).to_batches():
                    yield table

    schema = "doc_id long, start long, n_tokens long, ids_crc32 long, file string"
    slots = files.sparkSession.sparkContext.defaultParallelism
    return files.repartition(4 * slots, "file").mapInArrow(read, schema)


def document_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the token ids of all ``documents`` to wavelet-matrix files and list them from there."""
    folder = fresh_dir(spark, "token-shards")
    docs = read_table(spark, data_dir, "documents")
    return read_shards(write_shards(docs, folder, read_vocabulary(vocabulary_path())), folder)
