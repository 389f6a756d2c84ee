"""Turn raw documents into packed training sequences, stage by stage.

Each stage is a function of ``(spark, docs, data_dir)``. It works on what the stage
before it kept, and all but the last return the columns they were given. Between
stages the documents are written to the folder in ``spark.checkpoint.dir``, so a
stage can be repeated from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from phasewise.llm.language import UNKNOWN, held_out, identify, learned_profiles
from phasewise.llm.line_duplicates import without_repeated_lines
from phasewise.llm.mixing import mixed_documents
from phasewise.llm.order_minhash import without_near_copies
from phasewise.llm.packing import pack_documents
from phasewise.llm.scratch import stored
from phasewise.llm.tokens import read_vocabulary, vocabulary_path
from phasewise.sources.tables import read_spread, spread

# Most texts of a known language score above 0.5, and short or noisy ones above 0.35.
LEAST_SCORE = 0.3


def drop_unknown_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents whose text resembles one of the languages of the labelled documents.

    Texts without a letter go, as do those whose score is below :data:`LEAST_SCORE`.
    Where no labelled text tells the languages apart, every text with a letter stays.
    """
    docs = spread(docs)
    profiles = learned_profiles(held_out(docs).where("not held_out"))
    if not profiles:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    # Numbered names cannot clash with the columns that are added.
    numbered = docs.toDF(*["text" if c == "text" else f"column{i}" for i, c in enumerate(docs.columns)])
    kept = identify(numbered, profiles).where((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= LEAST_SCORE))
    return kept.select(*numbered.columns).toDF(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first occurrence of each line, and drop documents left without one."""
    return without_repeated_lines(spread(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return without_near_copies(spread(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources have their target weights."""
    return mixed_documents(spread(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place the documents' tokens in sequences of 2048."""
    return pack_documents(spread(docs), read_vocabulary(vocabulary_path()))


STAGES = [
    ("language identification", drop_unknown_languages),
    ("line deduplication", drop_repeated_lines),
    ("near-copy removal", drop_near_copies),
    ("source mixing", mix_sources),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a data folder."""
    docs = read_spread(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
