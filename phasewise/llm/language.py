"""Identify a document's language by the rank order of its most frequent n-grams.

A profile lists the most frequent runs of one to three characters, the most
frequent first. A document's profile is compared with each language's by
out-of-place distance: how many places apart each of the document's n-grams
stands in both lists, and the length of a list for one that the language lacks.
The nearest language wins; the score is 1 less the share of the greatest distance
possible.

N-grams come from lower-case words with a blank on either side; any character but
a letter ends a word. They are counted over whole texts, as numbers in sorted
arrays, for many documents at a time.

Rules: a text without a letter is ``und`` with score 0, as is a null one, and so
are all texts when there was no labelled text to learn from; of languages equally
near, the first by name wins; no documents give no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from phasewise.llm.tokens import slices
from phasewise.sources.tables import read_spread

UNKNOWN = "und"
# Length of a profile.
PLACES = 300
# About so many labelled documents of each language are learned from, chosen by a
# hash of their id: enough for stable ranks of the most frequent n-grams.
LEARN_FROM = 5_000
# Every fifth document by hash is held out from learning.
FOLDS = 5
# Counting takes about a hundred times the bytes of a slice.
SLICE_BYTES = 1_000_000

# A sorted number holds a document's place in its slice, the count of an n-gram
# and the n-gram's hash. Counts above the greatest that fits rank alike.
GRAM_BITS, COUNT_BITS, TEXT_BITS = 28, 22, 14
MOST_TEXTS, MOST_COUNTED = 1 << TEXT_BITS, (1 << COUNT_BITS) - 1
GRAMS = np.uint64((1 << GRAM_BITS) - 1)


@cache
def _letters() -> np.ndarray:
    """For each code point its letter in lower case, or 0."""
    points = (chr(i) for i in range(0x110000))
    return np.array([ord(c.lower()[0]) if c.isalpha() else 0 for c in points], np.uint32)


def _counted(keys: np.ndarray, counts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ``keys``, ascending, and how often each occurs."""
    if counts is None:
        keys = np.sort(keys)
    else:
        order = np.argsort(keys, kind="stable")
        keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.concatenate([keys[:1] == keys[:1], keys[1:] != keys[:-1]]))
    sizes = np.diff(first, append=len(keys))
    return keys[first], sizes if counts is None else np.add.reduceat(counts, first) if len(first) else counts


def gram_counts(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, n-gram, count) of ``texts``, ascending by text and n-gram."""
    points = np.frombuffer("\n".join([*texts, ""]).encode("utf-32-le", "surrogatepass"), "<u4")
    letters = _letters()[points].astype(np.uint64)
    ends = np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts)) + 1)
    found = []
    for start in range(0, len(letters), SLICE_BYTES):
        stop = min(len(letters), start + SLICE_BYTES)
        at = np.arange(start, stop)[letters[start:stop] > 0]
        text = np.searchsorted(ends, at, "right").astype(np.uint64) << np.uint64(GRAM_BITS)
        # The characters around a letter; what is no letter is a blank, so no
        # n-gram reaches over it. The last character of all is one.
        a, b, c = letters[at - 1], letters[at], letters[at + 1]
        grams = [b, a << np.uint64(21) | b | np.uint64(1 << 42), a << np.uint64(42) | b << np.uint64(21) | c]
        # A word's last letter with the blank after it.
        last = c == 0
        grams.append(b[last] << np.uint64(21) | np.uint64(1 << 42))
        texts_of = np.concatenate([text, text, text, text[last]])
        hashed = np.concatenate(grams) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - GRAM_BITS)
        found.append(_counted(texts_of | hashed))
    keys, counts = found[0] if len(found) == 1 else _counted(*map(np.concatenate, zip(*found))) if found else (points, points)
    return (keys >> np.uint64(GRAM_BITS)).astype(np.int64), keys & GRAMS, counts


def ranked_grams(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, place, n-gram) of each text's profile; of n-grams as frequent, the first by hash leads."""
    text, gram, count = gram_counts(texts)
    rare = (MOST_COUNTED - np.minimum(count, MOST_COUNTED)).astype(np.uint64)
    keys = np.sort(text.astype(np.uint64) << np.uint64(GRAM_BITS + COUNT_BITS) | rare << np.uint64(GRAM_BITS) | gram)
    text = (keys >> np.uint64(GRAM_BITS + COUNT_BITS)).astype(np.int64)
    place = np.arange(len(text)) - np.searchsorted(text, np.arange(len(texts)))[text]
    top = place < PLACES
    return text[top], place[top], keys[top] & GRAMS


def learned_profiles(docs: DataFrame, learn_from: int = LEARN_FROM) -> dict[str, list[int]]:
    """The profile of each language of the labelled ``docs`` (``doc_id``, ``text``, ``lang``)."""
    labelled = docs.where("lang is not null and text is not null")
    share = labelled.groupBy("lang").agg((F.lit(float(learn_from)) / F.count(F.lit(1))).alias("_share"))
    chosen = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < F.col("_share") * 1_000_000
    # One row a language.
    sample = labelled.join(F.broadcast(share), "lang").where(chosen).select("lang", "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", SLICE_BYTES):
                langs = part.column("lang").dictionary_encode()
                for k, lang in enumerate(langs.dictionary.to_pylist()):
                    _, gram, n = gram_counts(["\n".join(part.column("text").filter(pc.equal(langs.indices, k)).to_pylist())])
                    yield pa.record_batch([pa.array([lang] * len(n)), pa.array(gram.astype(np.int64)), pa.array(n)], ["lang", "gram", "n"])

    grams = sample.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    profiles: dict[str, list[int]] = {}
    for row in grams.withColumn("place", place).where(F.col("place") <= PLACES).orderBy("lang", "place").collect():
        profiles.setdefault(row["lang"], []).append(row["gram"])
    return profiles


def identify(docs: DataFrame, profiles: dict[str, list[int]]) -> DataFrame:
    """Add ``lang_pred`` and ``score`` to ``docs`` by the text alone."""
    languages = sorted(profiles)
    known = np.unique(np.array([g for p in profiles.values() for g in p], np.uint64))
    places = np.full((len(languages), len(known)), -1)
    for k, lang in enumerate(languages):
        places[k, np.searchsorted(known, np.array(profiles[lang], np.uint64))] = np.arange(len(profiles[lang]))

    def nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for run in range(0, len(batch), MOST_TEXTS):
                for part in slices(batch.slice(run, MOST_TEXTS), "text", SLICE_BYTES):
                    text, place, gram = ranked_grams(pc.fill_null(part.column("text"), "").to_pylist())
                    size = np.bincount(text, minlength=len(part))
                    best, least = np.full(len(part), -1), np.full(len(part), np.inf)
                    if len(known):
                        at = np.minimum(np.searchsorted(known, gram), len(known) - 1)
                        for k in range(len(languages)):
                            theirs = np.where(known[at] == gram, places[k, at], -1)
                            apart = np.where(theirs < 0, PLACES, np.abs(theirs - place))
                            distance = np.bincount(text, apart, minlength=len(part))
                            nearer = (distance < least) & (size > 0)
                            best[nearer], least[nearer] = k, distance[nearer]
                    score = np.where(best < 0, 0.0, 1 - np.where(best < 0, 0, least) / np.maximum(size * PLACES, 1))
                    names = pa.array([*languages, UNKNOWN]).take(pa.array(np.where(best < 0, len(languages), best)))
                    yield pa.record_batch([*part.columns, names, pa.array(score)], [*part.schema.names, "lang_pred", "score"])

    types = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(nearest, f"{types}, lang_pred string, score double")


def held_out(docs: DataFrame) -> DataFrame:
    """Add ``held_out`` to ``docs``: whether the CRC-32 of the id, as text, is divisible by :data:`FOLDS`."""
    fold = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % FOLDS
    return docs.withColumn("held_out", fold == 0)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of all ``documents``, learned from those not held out."""
    docs = held_out(read_spread(spark, data_dir, "documents"))
    profiles = learned_profiles(docs.where("not held_out"))
    return identify(docs.select("doc_id", "held_out", "text"), profiles).drop("text")
