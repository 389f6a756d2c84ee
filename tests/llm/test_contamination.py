"""Benchmark passages in documents, against a search of every window by plain loops."""

import random
import re

from phasewise.llm.contamination import contamination


def plain_words(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def plain_contamination(text, items):
    words, hit, found = plain_words(text), set(), set()
    for item_id, item in items:
        own = plain_words(item)
        n = min(10, len(own))
        for start in range(len(own) - n + 1 if n else 0):
            for at in range(len(words) - n + 1):
                if words[at : at + n] == own[start : start + n]:
                    hit |= set(range(at, at + n))
                    found.add(str(item_id))
    return len(words), len(hit), sorted(found)


def test_equals_a_search_of_every_window(spark):
    draw = random.Random(4)
    # Few different words, so that shingles repeat within and between texts; made up for the test.
    text = lambda n: " ".join(draw.choices(["a", "B", "été", "d4", "É"], k=n))
    items = [(i, text(n)) for i, n in enumerate([12, 30, 10, 9, 7, 5, 4, 3, 11, 11])] + [(10, None), (11, "..."), (2, text(14)), (None, text(13))]
    docs = [(i, text(draw.randrange(60)), "x", 1) for i in range(40)]
    docs += [(100 + i, f"{text(20)}, {items[i % 10][1].upper()}\n{text(15)}", "x", 1) for i in range(30)]
    docs += [(200, None, None, None), (201, "", None, None), (202, "?!", None, None), (None, items[1][1], None, None), (1, items[0][1], None, None), (1, items[0][1], None, None)]
    table = spark.createDataFrame(docs, "doc_id long, text string, words string, n_hit int")
    found = contamination(table, spark.createDataFrame(items, "item_id long, text string")).collect()
    expected = [(d[0], *plain_contamination(d[1], items)) for d in docs]
    # An item without an id is found but cannot be named.
    expected = [(*e[:3], [i for i in e[3] if i != "None"]) for e in expected]
    key = lambda r: (r[0] is None, r[0] or 0, r[1], r[2])
    assert sorted([tuple(r) for r in found], key=key) == sorted(expected, key=key)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b c")], "doc_id long, text string")
    items = spark.createDataFrame([], "item_id long, text string")
    assert [tuple(r) for r in contamination(docs, items).collect()] == [(1, 3, 0, [])]
    assert contamination(docs.limit(0), docs.withColumnRenamed("doc_id", "item_id")).count() == 0


def test_a_large_benchmark_is_joined_without_broadcast(spark, monkeypatch):
    from phasewise.llm import contamination as module

    monkeypatch.setattr(module, "BROADCAST_WORDS", 0)
    text = " ".join(f"w{i}" for i in range(30))
    docs = spark.createDataFrame([(1, f"x {text} y"), (2, text[:40])], "doc_id long, text string")
    items = spark.createDataFrame([(7, text)], "item_id long, text string")
    assert [tuple(r) for r in contamination(docs, items).orderBy("doc_id").collect()] == [(1, 32, 30, ["7"]), (2, 13, 12, ["7"])]
