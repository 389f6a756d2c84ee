"""Deal documents to shards by a consistent-hash ring with virtual nodes and bounded loads.

Each shard owns many points on a ring of hashes. A document belongs to the first
point clockwise from the hash of its id; where that shard is full, it goes on
clockwise to the next one with room. No shard gets more than its even share of
bytes plus a small margin, and adding a shard moves little besides what the new
shard takes.

The ring is cut into arcs between points and each arc into cells. Cells, not
documents, are placed one by one, the heaviest first, so the work on Spark's
driver depends on the number of cells and not on the table.

Rules: a document weighs the UTF-8 bytes of its text plus 1 (a null text weighs
1); a null id is an id like any other; rows that repeat an id share a cell; no
documents give no rows.
"""

from __future__ import annotations

import bisect
import hashlib

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from phasewise.sources.tables import read_spread

SHARDS = 8
POINTS_PER_SHARD = 128
# Cells of the whole ring: each holds about 0.002% of a large table.
CELLS = 1 << 16
# How far a shard may exceed its even share.
MARGIN = 0.0005


def ring(shards: int, points: int = POINTS_PER_SHARD) -> list[tuple[int, int]]:
    """The points of the ring as (cell, shard), in ring order."""

    def cell(shard: int, point: int) -> int:
        return int.from_bytes(hashlib.sha256(f"{shard}/{point}".encode()).digest()[:8]) % CELLS

    return sorted((cell(s, p), s) for s in range(shards) for p in range(points))


def place_cells(loads: dict[int, int], shards: int, margin: float = MARGIN) -> dict[int, int]:
    """The shard of each cell, given the cells' bytes.

    Each cell goes to the first shard clockwise that has room for it; a cell too
    heavy for any goes to the shard with the least.
    """
    points = ring(shards)
    room = [sum(loads.values()) * (1 + margin) / shards] * shards
    placed = {}
    for cell, load in sorted(loads.items(), key=lambda x: (-x[1].bit_length(), x[0])):
        at = bisect.bisect_left(points, (cell, 0))
        clockwise = dict.fromkeys(shard for _, shard in points[at:] + points[:at])
        shard = next((s for s in clockwise if room[s] >= load), max(clockwise, key=lambda s: room[s]))
        placed[cell] = shard
        room[shard] -= load
    return placed


def shard_documents(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Per row of ``docs`` (``doc_id``, ``text``): size, CRC-32 of the text, shard, and place in the shard.

    ``slot`` numbers a shard's documents cell by cell. Every row is read once for
    the cells' loads and once for the result.
    """
    text = F.coalesce("text", F.lit(""))
    sized = docs.select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.pmod(F.xxhash64("doc_id"), F.lit(CELLS)).cast("int").alias("cell"),
    )
    cells = sized.groupBy("cell").agg(F.sum("size").alias("load"), F.count(F.lit(1)).alias("n")).collect()
    placed = place_cells({c["cell"]: c["load"] for c in cells}, shards)
    first, rows = [0] * shards, []
    for c in sorted(cells, key=lambda c: c["cell"]):
        shard = placed[c["cell"]]
        rows.append((c["cell"], shard, first[shard]))
        first[shard] += c["n"]
    # At most one row a cell: about 1 MB.
    places = F.broadcast(docs.sparkSession.createDataFrame(rows, "cell int, shard int, first long"))
    own = F.row_number().over(Window.partitionBy("cell").orderBy("doc_id", "text_crc32", "size")) - 1
    return sized.withColumn("own", own).join(places, "cell").select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        (F.col("first") + F.col("own")).alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deal all ``documents`` to eight shards of nearly equal bytes."""
    return shard_documents(read_spread(spark, data_dir, "documents"))
