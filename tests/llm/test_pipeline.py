"""The pipeline's stages on rows made up for the test: what stays, and columns named like results."""

import random

import corpus_pipeline
from corpus_pipeline import STAGES

DOCS = "doc_id long, text string, lang string, source string, n_chars long, score double, lang_pred string, removed string, _id long, kept boolean"


def texts(seed, n, letters="abcdefghijklmnop"):
    draw = random.Random(seed)
    vocabulary = ["".join(draw.choices(letters, k=draw.randrange(2, 9))) for _ in range(400)]
    return [" ".join(random.Random(f"{seed}{i}").choices(vocabulary, k=60)) for i in range(n)]


def test_filters_keep_clean_documents_and_all_columns(spark):
    english, greek = texts(1, 40), texts(2, 3, "αβγδεζηθικλμ")
    rows = [(i, t, "en", "ab"[i % 2]) for i, t in enumerate(english)]
    # One id with two texts, one text with two ids, a near copy, another script, and texts without letters.
    near = english[3].split()
    rows += [(5, texts(3, 1, "abcdefghijklmnop")[0], "en", "a"), (100, english[1], "en", "a"), (101, " ".join([*near[:9], "edited", *near[9:]]), "en", "a")]
    rows += [(200 + i, t, None, "c") for i, t in enumerate(greek)] + [(300, "12 -- 34", None, "c"), (301, "", None, "c"), (302, None, None, "c")]
    docs = spark.createDataFrame([(*r, len(r[1] or ""), 0.5, "x", "y", 1, True) for r in rows], DOCS)
    for name, stage in STAGES[:3]:
        docs = corpus_pipeline.stored(stage(spark, docs, ""), "test-stage")
        assert docs.schema.simpleString() == spark.createDataFrame([], DOCS).schema.simpleString(), name
    left = sorted((r.doc_id, r.text) for r in docs.collect())
    assert left == sorted([(i, t) for i, t in enumerate(english)] + [(5, rows[40][1])])
