"""Pack documents into sequences of a fixed length, cutting only longer ones.

The lengths of all pieces form a histogram with at most as many rows as a
sequence has tokens. Over it, a configuration linear program asks for the fewest
sequences, where a configuration says which lengths share one. Multiplicative
weights solve it: lengths that are covered least weigh most, and a knapsack
dynamic program finds the fullest configurations at these weights. The solution
is rounded down to whole sequences, and best fit packs what is left. Only the
histogram and the resulting layout, both bounded by the sequence length, pass
through Spark's driver; every piece finds its place by its number among the
pieces of its length.

Rules: a null text is empty; each document ends with id 0, so an empty one has
one token; rows that repeat an id are documents of their own; no documents make
no sequences.
"""

from __future__ import annotations

import bisect
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from phasewise.llm.numbering import numbered
from phasewise.llm.scratch import stored
from phasewise.llm.tokens import encoder, read_vocabulary, slices, vocabulary_path
from phasewise.sources.tables import read_spread

SEQUENCE_TOKENS = 2048
# Share of a length's pieces that one pricing round may place before weights are renewed.
STEP = 0.25
# A configuration is used when its weight is at least this part of the greatest.
NEAR_BEST = 0.98
# How fast the weight of a length falls as its pieces are placed.
LEARNING_RATE = 4.0


def _priced(weights: np.ndarray, room: int) -> tuple[np.ndarray, np.ndarray]:
    """Knapsack over lengths 1..room: best total weight within each room, and the length to take there (0: none)."""
    best, take = np.zeros(room + 1), np.zeros(room + 1, np.int64)
    for c in range(1, room + 1):
        sums = weights[1 : c + 1] + best[c - 1 :: -1]
        k = int(sums.argmax())
        best[c], take[c] = (sums[k], k + 1) if sums[k] > best[c - 1] else (best[c - 1], -1)
    return best, take


def _configuration(first: int, take: np.ndarray, room: int) -> dict[int, int]:
    """The configuration that holds ``first`` and the best filling of the rest."""
    held, left = {first: 1}, room - first
    while left > 0:
        n = int(take[left])
        if n > 0:
            held[n] = held.get(n, 0) + 1
        left -= n if n > 0 else 1
    return held


def fractional_cover(counts: np.ndarray) -> list[tuple[float, dict[int, int]]]:
    """Near-optimal fractional solution of the configuration program for ``counts[length]`` pieces."""
    room = len(counts) - 1
    present = np.flatnonzero(counts)
    placed, solution = np.zeros(room + 1), []
    while len(present) and placed[present].min() < 1:
        weights = np.full(room + 1, -np.inf)
        weights[present] = np.exp(-LEARNING_RATE * placed[present]) * present
        best, take = _priced(weights, room)
        limit = placed + STEP
        value = weights[present] + best[room - present]
        near = present[value >= NEAR_BEST * value.max()]
        for first in near[np.argsort(placed[near], kind="stable")].tolist():
            held = _configuration(first, take, room)
            step = min((limit[n] - placed[n]) * counts[n] / k for n, k in held.items())
            if step > 1e-9:
                solution.append((step, held))
                for n, k in held.items():
                    placed[n] += step * k / counts[n]
    return solution


def best_fit(counts: np.ndarray) -> list[tuple[int, dict[int, int]]]:
    """Best fit, longest pieces first, over a histogram; returns (sequences, configuration)."""
    room = len(counts) - 1
    # Open sequences of equal content are handled together, by room left.
    opened: dict[int, list[tuple[int, dict[int, int]]]] = {}
    rooms: list[int] = []

    def put(left: int, times: int, held: dict[int, int]) -> None:
        if left not in opened:
            opened[left] = []
            bisect.insort(rooms, left)
        opened[left].append((times, held))

    for n in np.flatnonzero(counts)[::-1].tolist():
        pieces = int(counts[n])
        while pieces:
            at = bisect.bisect_left(rooms, n)
            if at < len(rooms):
                left = rooms[at]
                times, held = opened[left].pop()
                if not opened[left]:
                    del opened[left], rooms[at]
            else:
                left, times, held = room, pieces, {}
            each = min(left // n, pieces)
            used = min(times, pieces // each)
            if held and used < times:
                put(left, times - used, held)
            put(left - each * n, used, {**held, n: each})
            pieces -= used * each
    return [x for group in opened.values() for x in group]


def plan_sequences(counts: np.ndarray) -> list[tuple[int, dict[int, int]]]:
    """How many sequences of which configuration hold ``counts[length]`` pieces of each length."""
    left, plan, solution = counts.astype(np.int64).copy(), [], fractional_cover(counts)
    # A cover holds some lengths more than once. Scaled to their volume it leaves
    # pieces of every length, with which best fit closes the last gaps.
    scale = counts @ np.arange(len(counts)) / (len(counts) - 1) / max(1, sum(amount for amount, _ in solution))
    # Long pieces go first, while there are short ones to go with them.
    for amount, held in sorted(solution, key=lambda x: -max(x[1])):
        times = min(int(amount * scale), *(int(left[n]) // k for n, k in held.items()))
        if times:
            plan.append((times, held))
            for n, k in held.items():
                left[n] -= times * k
    return plan + best_fit(left)


def layout(plan: list[tuple[int, dict[int, int]]]) -> np.ndarray:
    """The plan by length: rows of (length, first number, pieces a sequence, first sequence, offset).

    The pieces of a length, numbered from 0, fill the plan's sequences in turn.
    """
    rows, used, sequence = [], {}, 0
    for times, held in plan:
        offset = 0
        for n, k in held.items():
            rows.append((n, used.get(n, 0), k, sequence, offset))
            used[n] = used.get(n, 0) + times * k
            offset += n * k
        sequence += times
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def token_pieces(docs: DataFrame, vocabulary: bytes, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Encode ``docs`` (``doc_id``, ``text``) and cut documents longer than ``size``; the first piece takes the rest."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                tokens, ends = encoder(vocabulary).encode(part.column("text"))
                lengths = np.diff(ends, prepend=0)
                pieces = -(-lengths // size)
                row = np.repeat(np.arange(len(ends)), pieces)
                piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                stop = lengths[row] - (pieces[row] - 1 - piece) * size
                start = np.maximum(stop - size, 0)
                data, first = memoryview(np.ascontiguousarray(tokens)).cast("B"), (ends - lengths)[row]
                crcs = [zlib.crc32(data[4 * a : 4 * b]) for a, b in zip((first + start).tolist(), (first + stop).tolist())]
                yield pa.record_batch(
                    {
                        "doc_id": part.column("doc_id").cast(pa.int64()).take(pa.array(row)),
                        "piece": pa.array(piece, pa.int32()),
                        "start": pa.array(start),
                        "length": pa.array(stop - start),
                        "ids_crc32": pa.array(crcs, pa.int64()),
                    }
                )

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long"
    return docs.select("doc_id", "text").mapInArrow(cut, schema)


def pack(pieces: DataFrame, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to stored ``pieces`` with a ``length`` of 1 to ``size``.

    The driver gets one count for each length, and the tasks the plan's layout:
    both are bounded by ``size``, not by the documents.
    """
    counts = np.zeros(size + 1, np.int64)
    for row in pieces.groupBy("length").count().collect():
        counts[row["length"]] = row["count"]
    rows = layout(plan_sequences(counts))
    columns = pieces.columns
    # The plan's rows of a length follow each other, so one search finds a piece's row.
    keys = rows[:, 0] << 44 | rows[:, 1]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, number = batch.column("length").to_numpy(), batch.column("number").to_numpy()
            row = rows[np.searchsorted(keys, length << 44 | number, "right") - 1]
            nth = number - row[:, 1]
            sequence, offset = row[:, 3] + nth // row[:, 2], row[:, 4] + nth % row[:, 2] * length
            kept = [batch.column(c) for c in columns]
            yield pa.record_batch([*kept, pa.array(sequence), pa.array(offset)], [*columns, "sequence_id", "offset"])

    each = numbered(pieces, ["length"], ["doc_id", "piece", "ids_crc32"], "number")
    types = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return each.mapInArrow(place, f"{types}, sequence_id long, offset long")


def pack_documents(docs: DataFrame, vocabulary: bytes, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pieces of all ``docs`` with their sequence and their place in it."""
    return pack(stored(token_pieces(docs, vocabulary, size), "token-pieces"), size)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all ``documents`` into sequences of 2048 tokens."""
    return pack_documents(read_spread(spark, data_dir, "documents"), read_vocabulary(vocabulary_path()))
