"""Turning raw trace lines into typed phases.

A trace line is ``start;end;duration;patterns;npatterns;jobs;njobs`` with
``,``-separated lists and no quoting. Collectors write header lines (first
field ``start``) anywhere in a file, and lines can be blank, truncated or hold
values that are not numbers. :func:`classify_lines` sorts every line into
``header``, ``bad`` (with a reason) or ``phase`` in one projection, so the
typed table and the quarantine come from the same rules.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from phasewise.functions.columns import (
    DECIMAL_PATTERN,
    parse_id_list,
    strict_int,
)

# Columns of the typed phase table, in order, after the line identity.
PHASE_COLUMNS = [
    "phase_start",
    "phase_end",
    "duration",
    "patterns",
    "npatterns",
    "jobs",
    "njobs",
]

LINE_ID_COLUMNS = ["trace_id", "file_name", "line_no"]


def _clean(line: Column) -> Column:
    # One trailing carriage return (CRLF files) is not part of the line.
    return F.when(line.endswith("\r"), line.substr(F.lit(1), F.length(line) - 1)).otherwise(line)


def classify_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add ``_kind`` (header, bad, phase), ``_reason`` and the parsed fields.

    Reasons, first that applies: ``blank`` for an empty line, ``short`` for
    fewer than seven fields, ``duration`` when the third field is not a decimal
    number and ``count`` when the fifth or seventh is not an integer. Fields
    beyond the seventh are ignored.

    The line is split once in a projection; the typed fields are then emitted
    by a one-row ``inline`` generator. Filters on the typed fields stay above
    the generator, so Catalyst cannot copy the split into every predicate.
    """
    others = [c for c in lines.columns]
    split = lines.select(*others, _clean(F.col(line_col)).alias("_text")).withColumn(
        "_fields", F.split(F.col("_text"), ";", -1)
    )

    def field(i: int) -> Column:
        # 0-based; null when the line has fewer fields.
        return F.get(F.col("_fields"), i)

    text = F.col("_text")
    is_header = text.startswith("start;") | (text == "start")
    reason = (
        F.when(is_header, F.lit(None).cast("string"))
        .when(text == "", "blank")
        .when(F.size("_fields") < 7, "short")
        .when(~field(2).rlike(DECIMAL_PATTERN), "duration")
        .when(strict_int(field(4)).isNull() | strict_int(field(6)).isNull(), "count")
    )
    # The generator carries the reason and the raw field texts only; the
    # typed columns are derived above it, so a query that never reads a list
    # never splits it.
    record = F.struct(
        reason.alias("_reason"),
        is_header.alias("_header"),
        *[field(i).alias(f"_f{i}") for i in range(7)],
    )
    typed = split.select(*others, F.inline(F.array(record)))
    kind = F.when(F.col("_header"), "header").when(F.col("_reason").isNotNull(), "bad").otherwise("phase")
    return typed.select(
        *others,
        "_reason",
        kind.alias("_kind"),
        F.col("_f0").alias("phase_start"),
        F.col("_f1").alias("phase_end"),
        F.col("_f2").try_cast("double").alias("duration"),
        parse_id_list("_f3").alias("patterns"),
        strict_int("_f4").alias("npatterns"),
        parse_id_list("_f5").alias("jobs"),
        strict_int("_f6").alias("njobs"),
    )


def parse_phase_lines(lines: DataFrame) -> DataFrame:
    """Typed phases of the good lines, one row per good line, repeats kept.

    Input columns: ``trace_id``, ``file_name``, ``line_no``, ``line``. Output:
    the line identity followed by :data:`PHASE_COLUMNS`.
    """
    return (
        classify_lines(lines)
        .where(F.col("_kind") == "phase")
        .select(*LINE_ID_COLUMNS, *PHASE_COLUMNS)
    )


def bad_lines(lines: DataFrame) -> DataFrame:
    """Quarantine: the lines that are not phases (headers excluded), with a reason."""
    return (
        classify_lines(lines)
        .where(F.col("_kind") == "bad")
        .select(*LINE_ID_COLUMNS, "line", F.col("_reason").alias("reason"))
    )


def read_trace_text(spark: SparkSession, path: str) -> DataFrame:
    """Read trace text files (a file, folder or glob) as raw lines.

    Gives the columns of a line table: ``trace_id`` (null, since text carries
    no trace key), ``file_name`` and ``line_no`` (null; text lines carry no
    stable position) and ``line``.
    """
    return spark.read.text(path).select(
        F.lit(None).cast("bigint").alias("trace_id"),
        F.input_file_name().alias("file_name"),
        F.lit(None).cast("bigint").alias("line_no"),
        F.col("value").alias("line"),
    )


def _plain_path(path: str) -> Column:
    """Column ``path`` as people write it: no escapes, and no scheme for local files."""
    decoded = F.url_decode(F.replace(F.col(path), F.lit("+"), F.lit("%2B")))
    return F.regexp_replace(decoded, "^file:/+", "/")


def named_lines(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Give the lines of :func:`read_numbered_text` the trace and name of their file.

    ``files`` (``path``, ``trace_id``, ``file_name``) has one row per text file. Lines
    of a file that it does not list keep the path as name and have no trace.
    """
    known = files.select(F.regexp_replace("path", "^file:/+", "/").alias("_path"), F.col("trace_id").alias("_trace"), F.col("file_name").alias("_name"))
    both = lines.withColumn("_plain", _plain_path("file_name")).join(known, F.col("_plain") == F.col("_path"), "left")
    name = F.coalesce("_name", "file_name")
    return both.select(F.coalesce("_trace", "trace_id").alias("trace_id"), name.alias("file_name"), "line_no", "line")


def read_numbered_text(spark: SparkSession, path: str, trace_id: int | None = None) -> DataFrame:
    """The lines of trace text files with their file and their number in it, from 1.

    A folder is read with all folders below it. Spark reads a large file in blocks. Rows of a block have consecutive ids, so a
    line's number follows from the block's first id and the lines of the blocks
    before; the text itself is not shuffled.
    """
    lines = spark.read.option("recursiveFileLookup", "true").text(path).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_id"),
        F.col("value").alias("line"),
    )
    blocks = lines.groupBy("file_name", "_block").agg(F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_lines"))
    before = F.sum("_lines").over(Window.partitionBy("file_name").orderBy("_block")) - F.col("_lines")
    blocks = blocks.select("file_name", "_block", (before - F.col("_first") + 1).alias("_shift"))
    return lines.join(blocks, ["file_name", "_block"]).select(
        F.lit(trace_id).cast("bigint").alias("trace_id"), "file_name", (F.col("_id") + F.col("_shift")).alias("line_no"), "line"
    )


def read_phases(spark: SparkSession, path: str) -> DataFrame:
    """Typed phases of the trace text files at ``path`` (a file, folder or glob)."""
    return parse_phase_lines(read_trace_text(spark, path))
