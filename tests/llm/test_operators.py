"""Each operator on small rows made up for the test, against brute force or a round trip."""

import json
import os
import random
import zlib
from functools import cache
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from corpus_pipeline import drop_unknown_languages
from phasewise.llm.language import held_out, identify, learned_profiles
from phasewise.llm.mixing import mix, mixed_documents, source_targets
from phasewise.llm.packing import best_fit, pack_documents, plan_sequences
from phasewise.llm.quotes import linked_conversations
from phasewise.llm.sharding import place_cells, shard_documents
from phasewise.llm.tokens import PLAIN, TextEncoder, encoder, read_vocabulary, vocabulary_path
from phasewise.llm.top_k import top_k
from phasewise.llm.vector_duplicates import vector_duplicates
from phasewise.llm.wavelet import Shard, read_shards, write_shards
from phasewise.operators.components import components
from phasewise.session import fresh_dir

DOCS = "doc_id long, text string, lang string, source string, n_chars long, tokens string, size string"
WORDS = "river stone window market copper garden silver thunder basket candle forest harbour ladder marble needle orchard pepper quarry ribbon saddle".split()


def sentence(seed, n):
    return " ".join(random.Random(seed).choices([a + b for a in WORDS for b in WORDS], k=n))


@pytest.fixture(scope="module")
def docs(spark):
    """Odd rows: nulls, empty and very long texts, repeated rows, and columns named like results."""
    long = sentence(1, 9000)
    rows = [
        (1, "Hello  world\n\n\tand more", "en", "a", 1, "x", "y"),
        (2, None, None, None, None, None, None),
        (3, "", "en", "b", 0, None, None),
        (4, long, "en", "b", len(long), None, None),
        (5, "same words again", "en", "a", 16, None, None),
        (5, "same words again", "en", "a", 16, None, None),
        (6, "... 123 \x85 <|endoftext|>", None, "c", 5, None, None),
    ]
    return spark.createDataFrame(rows, DOCS)


@pytest.fixture(scope="module")
def vocabulary():
    return read_vocabulary(vocabulary_path())


@cache
def fresh_tokenizer(vocabulary):
    return Tokenizer.from_buffer(vocabulary)


def plain_ids(vocabulary, text):
    return [*fresh_tokenizer(vocabulary).encode(text or "", add_special_tokens=False).ids, 0]


def test_encoder_equals_whole_text_encoding(vocabulary):
    parts = [" ", "  ", "\n", "\t", "\xa0", "\x1c", " ", "a", "été", "'s", "'these", ",", "12", "б", "²", "<|endoftext|>"]
    draw = random.Random(3)
    texts = ["".join(draw.choices(parts, k=draw.randrange(12))) for _ in range(3000)] + [None]
    ids, ends = encoder(vocabulary).encode(pa.array(texts))
    for text, start, end in zip(texts, [0, *ends], ends):
        assert ids[start:end].tolist() == plain_ids(vocabulary, text)


def test_plain_words_are_encoded_by_the_model_alone(vocabulary):
    letters = [chr(c) for c in range(0x41, 0x2B0) if PLAIN.fullmatch(" " + chr(c))]
    draw = random.Random(4)
    words = [" " + "".join(draw.choices(letters, k=draw.randrange(1, 12))) for _ in range(2000)] + [" " + c for c in letters] + [" the", " Thonre"]
    own = TextEncoder(vocabulary)
    for word in words:
        assert [*np.frombuffer(own.word(word), "<u4"), 0] == plain_ids(vocabulary, word), word
    # Nothing is left for the whole tokenizer, which takes twice as long.
    seen = []
    own.tokenizer = SimpleNamespace(encode_batch_fast=lambda new, **_: seen.extend(new) or [])
    own.pieces(words)
    assert not seen


def test_wavelet_shard_finds_tokens():
    tokens = np.random.default_rng(0).integers(0, 300, 5000).astype(np.uint32)
    shard = Shard(Shard.encode(pa.array([7]), np.array([5000]), tokens))
    assert (shard.tokens() == tokens).all()
    assert (shard.token_at([0, 77, 4999]) == tokens[[0, 77, 4999]]).all()
    for token in (0, 5, 299, 300, 100_000):
        assert shard.count(token) == (tokens == token).sum()
        assert (shard.occurrences(token) == np.flatnonzero(tokens == token)).all()


def test_token_files_round_trip(spark, docs, vocabulary):
    folder = fresh_dir(spark, "test-shards")
    rows = read_shards(write_shards(docs, folder, vocabulary, shard_tokens=1000), folder).orderBy("start").collect()
    start = 0
    expected = sorted((r.doc_id, r.text or "") for r in docs.collect())
    assert len(rows) == len(expected)
    for row, (doc_id, text) in zip(rows, expected):
        ids = np.array(plain_ids(vocabulary, text), "<u4")
        assert (row.doc_id, row.start, row.n_tokens, row.ids_crc32) == (doc_id, start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_packing_keeps_every_token(spark, docs, vocabulary):
    rows = pack_documents(docs, vocabulary).orderBy("sequence_id", "offset").collect()
    assert sum(r.length for r in rows) == sum(len(plain_ids(vocabulary, r.text)) for r in docs.collect())
    end = {}
    for r in rows:
        assert r.offset == end.get(r.sequence_id, 0)
        end[r.sequence_id] = r.offset + r.length
    assert max(end.values()) <= 2048


def test_plan_is_near_the_volume_bound():
    counts = np.bincount(np.random.default_rng(1).integers(1, 257, 20_000), minlength=257)
    plan = plan_sequences(counts)
    held = np.zeros(257, int)
    for times, lengths in plan:
        assert sum(n * k for n, k in lengths.items()) <= 256
        for n, k in lengths.items():
            held[n] += times * k
    assert (held == counts).all()
    assert sum(times for times, _ in plan) <= 1.015 * (counts @ np.arange(257)) / 256 + 1
    assert sum(times for times, _ in best_fit(np.bincount([3] * 10, minlength=8))) == 5


def test_targets_share_by_weight_up_to_the_limit(spark):
    sources = spark.createDataFrame([("a", 100), ("b", 1000), (None, 1000)], "source string, source_size long")
    target = {r.source: r.target for r in source_targets(sources).collect()}
    # 3150 words by weights 5, 2, 1: a stops at 200, b at 1966.7 and null at 983.3.
    assert target["a"] == 200 and abs(target["b"] - 2950 * 2 / 3) < 1e-6 and abs(target[None] - 2950 / 3) < 1e-6


def test_mix_meets_targets(spark, docs):
    rows = [(i, sentence(i, 5 + i % 40), "xyz"[i % 3]) for i in range(600)]
    mixed = mix(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    found = mixed.collect()
    assert sorted(found) == sorted(mixed.collect()) and len(found) == 600
    taken = {}
    for r in found:
        assert r.taken in (0, r.size, 2 * r.size)
        taken[r.target] = taken.get(r.target, 0) + r.taken
    assert all(abs(words - target) <= 5 for target, words in taken.items())
    assert mix(docs).count() == docs.count()
    assert mixed_documents(docs).columns == docs.columns


def test_vector_duplicates_equal_brute_force(spark):
    rng = np.random.default_rng(4)
    base = rng.normal(size=(30, 16))
    vectors = np.concatenate([base, base + rng.normal(scale=0.09, size=base.shape), base[:5], base[:5] * 3])
    rows = [(i, [float(x) for x in v], i % 30 % 2) for i, v in enumerate(vectors)]
    odd = [(100, None, 1), (101, [0.0] * 16, 1), (102, [None] + [1.0] * 15, 1), (103, [float("nan")] * 16, 1), (104, rows[0][1], None), (105, [], 0)]
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    label = np.array([r[2] for r in rows])
    near = (unit @ unit.T >= 0.93) & (label[:, None] == label)
    np.fill_diagonal(near, False)
    least = np.arange(len(rows))
    for _ in rows:
        least = np.minimum(least, np.where(near, least, len(rows)).min(axis=1))
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")
    found = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in vector_duplicates(table).collect()}
    assert found == {**{i: (near[i].sum(), least[i], least[i] == i) for i in range(len(rows))}, **{r[0]: (0, r[0], True) for r in odd}}


def test_top_k_equals_brute_force(spark):
    vectors = np.random.default_rng(5).integers(-9, 9, (400, 6)).astype(float)
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, vector array<double>")
    found = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in top_k(table, table.where("vec_id % 50 = 0"), 7).collect()}
    for q in range(0, 400, 50):
        scores = vectors @ vectors[q]
        best = sorted((i for i in range(400) if i != q), key=lambda i: (-scores[i], i))[:7]
        assert [found[q, n] for n in range(1, 8)] == [(i, scores[i]) for i in best]


def test_language_from_text_alone(spark, docs):
    rows = [(i, "the cat and the dog with the bird", "en") for i in range(20)] + [(i, "der Hund und die Katze mit dem Vogel", "de") for i in range(20, 40)]
    profiles = learned_profiles(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    asked = spark.createDataFrame([(1, "the dog"), (2, "Die Katze"), (3, "12 !"), (4, None)], "doc_id long, text string")
    assert {r.doc_id: r.lang_pred for r in identify(asked, profiles).collect()} == {1: "en", 2: "de", 3: "und", 4: "und"}
    assert {r.lang_pred for r in identify(asked, {}).collect()} == {"und"}
    assert identify(held_out(docs), profiles).count() == docs.count()


def test_unlabelled_texts_with_letters_stay(spark):
    rows = [(i, text, None) for i, text in enumerate(["the dog", "12 !", None, "", "猫"])]
    kept = drop_unknown_languages(spark, spark.createDataFrame(rows, "doc_id long, text string, lang string"), "")
    assert {r.doc_id for r in kept.collect()} == {0, 4}


def test_held_out_accuracy(spark, sf_dir):
    docs = held_out(spark.read.parquet(os.path.join(sf_dir, "documents.parquet")))
    found = identify(docs.where("held_out and lang is not null"), learned_profiles(docs.where("not held_out")))
    assert found.where("lang = lang_pred").count() >= 0.97 * found.count()


def test_quotes_rebuild_a_conversation(spark):
    # Made-up messages, with a rewrapped and a nested quote.
    rows = [
        (1, "user", "Where is the\nkey?"),
        (2, "assistant", "On the shelf.\n\nuser wrote:\n> where is the key?"),
        (3, "user", "Thanks!\n> On the shelf.\n>> Where is\n> > the key?"),
        (4, "user", "> never said\nNew topic"),
        (5, None, None),
    ]
    found = {r.id: (r.conversation, r.turn, json.loads(r.chat).get("content")) for r in linked_conversations(spark.createDataFrame(rows, "id long, role string, text string")).collect()}
    assert found == {1: (1, 0, "Where is the\nkey?"), 2: (1, 1, "On the shelf."), 3: (1, 2, "Thanks!"), 4: (4, 0, "New topic"), 5: (5, 0, "")}


def test_quotes_of_parts_find_their_message(spark):
    # Made-up messages that quote a sentence, paragraphs with answers between, and two messages.
    rows = [
        (1, "The oven is hot. Who brings the bread?\n\nThe soup needs salt.\n\nCall me at six."),
        (2, "> Who brings the bread?\nI do."),
        (3, "> The soup needs salt.\nAdded.\n> Call me at six.\nI will."),
        (4, "> I do.\n\n> Added.\n>\n> I will.\nThanks, both."),
    ]
    table = spark.createDataFrame([(i, "user", text) for i, text in rows], "id long, role string, text string")
    assert {r.id: r.parent for r in linked_conversations(table).collect()} == {1: None, 2: 1, 3: 1, 4: 3}


def test_conversations_with_one_opening_stay_apart(spark):
    # Made-up conversations that all begin with the same words; the last answer comes late.
    rows = [(2 * i + k, "user", text) for i in range(300) for k, text in enumerate(["Good morning!", f"Hello, number {i}.\n> Good morning!"])]
    rows += [(10_000 + i, "user", f"Note {i}") for i in range(300)] + [(20_000, "user", "And to you.\n> Good morning!")]
    table = spark.createDataFrame(rows, "id long, role string, text string").repartition(8)
    found = {r.id: r.parent for r in linked_conversations(table).where("parent is not null").collect()}
    assert found == {**{2 * i + 1: 2 * i for i in range(300)}, 20_000: 598}


def test_shards_are_even_and_gapless(spark, docs):
    table = spark.createDataFrame([(i, "x" * (i % 90)) for i in range(4000)], "doc_id long, text string")
    shards = {}
    for r in shard_documents(table).collect():
        shards.setdefault(r.shard, []).append((r.slot, r.size))
    bytes_of = [sum(size for _, size in rows) for rows in shards.values()]
    assert len(shards) == 8 and max(bytes_of) - min(bytes_of) < 0.02 * max(bytes_of)
    assert all(sorted(slot for slot, _ in rows) == list(range(len(rows))) for rows in shards.values())
    assert shard_documents(docs).count() == docs.count()


def test_a_new_shard_moves_little():
    loads = {cell: 10 for cell in range(0, 65536, 16)}
    before, after = place_cells(loads, 8), place_cells(loads, 9)
    assert sum(before[c] != after[c] for c in loads) < 0.35 * len(loads)


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(10, 40)] + [(100, i) for i in range(101, 130)] + [(7, 7)]
    found = {r.id: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 10 for i in range(10, 41)}, **{i: 100 for i in range(100, 130)}}
