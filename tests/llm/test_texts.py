"""Tokens, languages, shards and classifiers over small texts, null and odd rows included."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from aerolog.llm import bpe, language_id, quality, sharding, texts, token_counts, toxicity

TEXTS = [None, "", "   ", "Hello, it's 42 o'clock!\n\n  fin", "éèà ñandú straße 的一是 🙂🙂", "a" * 3000, "x y " * 2000]


@pytest.fixture(scope="module")
def ranks():
    return bpe.read_ranks(bpe.tokenizer_file())


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "clash") for i, t in enumerate(TEXTS)] + [(3, TEXTS[3], "clash"), (None, "no id", None)]
    return spark.createDataFrame(rows, "doc_id long, text string, score string")


def test_encoding_equals_the_library(ranks):
    library = tiktoken.Encoding("test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    encoder, decoder, dice = bpe.Encoder(ranks), bpe.Decoder(ranks), random.Random(3)
    letters = "aeiou tnrs", "абвгд", "0123456789", "的一是不了", "=-_*/\n\t ", "éèàüß"
    made = ["".join(dice.choice(dice.choice(letters)) for _ in range(dice.randint(1, 30))) for _ in range(2000)]
    for text in [t or "" for t in TEXTS] + made:
        ids = encoder.encode(text)
        assert ids == library.encode_ordinary(text)
        assert "".join(decoder.feed([i]) for i in ids) + decoder.finish() == text


def test_full_caches_start_anew_with_the_same_results(ranks, monkeypatch):
    texts = [t or "" for t in TEXTS] + ["unforeseen wordlike lettering", "unforeseen wordings", TEXTS[3]]
    scores = token_counts.zipf_scores(ranks)

    def results():
        encoder, trie = bpe.Encoder(ranks), token_counts.CountingTrie(scores)
        counts = []
        for text in texts:
            pieces = encoder.split(text)
            known = trie.counts_of(set(pieces))
            counts.append([known[p] for p in pieces])
        return [encoder.encode(t) for t in texts], counts

    roomy = results()
    for limit in ("MAX_STATES", "MAX_PIECES", "MAX_PAIRS"):
        monkeypatch.setattr(bpe, limit, 3)
    monkeypatch.setattr(token_counts, "MAX_NODES", 3)
    assert results() == roomy


def test_pieces_in_use_are_encoded_once(ranks, monkeypatch):
    monkeypatch.setattr(bpe, "MAX_PIECES", 20)
    encoder, encoded = bpe.Encoder(ranks), []
    encode = encoder.pieces.transducer.encode
    monkeypatch.setattr(encoder.pieces.transducer, "encode", lambda piece: encoded.append(piece) or encode(piece))
    for i in range(200):
        encoder.encode(f"often {i}")
    assert encoded.count(b"often") == 1
    assert len(encoder.pieces) + len(encoder.pieces.older) < 50


def test_decoder_replaces_an_unfinished_character(ranks):
    decoder = bpe.Decoder(ranks)
    assert decoder.feed([ranks[b"\xc3"]]) == "" and decoder.finish() == "�"
    assert decoder.feed([ranks[b"a"]]) == "a"


def test_round_trip_digests(docs, ranks):
    rows = bpe.round_trip_digests(docs, ranks).collect()
    assert len(rows) == len(TEXTS) + 2
    for row in rows:
        text = "no id" if row.doc_id is None else TEXTS[row.doc_id] or ""
        assert row.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()
    assert bpe.round_trip_digests(docs.limit(0), ranks).count() == 0


def test_counts_equal_plain_dynamic_programming(docs, ranks):
    scores = token_counts.zipf_scores(ranks)
    trie = token_counts.CountingTrie(scores)
    for piece in (b" hello", b" help", b"hello", b"\xc3\xa9t\xc3\xa9", b" unbelievably"):
        best = [(0.0, 0)]
        for end in range(1, len(piece) + 1):
            best.append(max((best[s][0] + scores[piece[s:end]], best[s][1] - 1) for s in range(end) if piece[s:end] in scores))
        assert trie.count(piece) == -best[-1][1]
    counts = {r.doc_id: r.n_tokens for r in token_counts.count_tokens(docs, scores).collect()}
    assert counts[0] == counts[1] == 0 and counts[3] > 5


def test_languages(spark):
    words = {"en": "the of and thing with there", "de": "der und über schön nicht straße", "fr": "le où être été français une"}
    dice = random.Random(1)
    rows = [(i, " ".join(dice.choices(words[lang].split(), k=20)), lang)
            for i, lang in enumerate(list(words) * 20)]
    docs = spark.createDataFrame([*rows, (900, None, "en"), (901, "12 !?", "en"), (902, "there", None)],
                                 "doc_id long, text string, lang string")
    found = {r.doc_id: r for r in language_id.identify_language(docs, language_id.fit_prototypes(docs)).collect()}
    assert all(found[i].lang_pred == lang for i, _, lang in rows)
    assert found[900].lang_pred == found[901].lang_pred == "und" and found[900].score == 0
    assert language_id.identify_language(docs, {}).where("lang_pred <> 'und'").count() == 0


def test_a_rare_language_is_learned_beside_a_common_one(spark):
    rows = [(i, "the of and thing with there", "en") for i in range(3000)] + [(i, "der und über schön nicht", "de") for i in range(3000, 3003)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert sorted(language_id.fit_prototypes(docs, at_most=20)) == ["de", "en"]


@pytest.mark.parametrize("total", [1, 2, 17, 1000])
def test_permutation(spark, total):
    places = [r[0] for r in spark.range(total).select(sharding.permuted(F.col("id"), total)).collect()]
    assert sorted(places) == list(range(total)) and (total < 100 or places != sorted(places))


def test_shards_are_even_gapless_and_repeatable(spark):
    rows = spark.createDataFrame([(i % 40 if i % 3 else None, "t") for i in range(500)], "doc_id long, text string")
    dealt = sharding.shard_rows(rows, ["doc_id", "text"], 7)
    slots = {}
    for r in dealt.collect():
        slots.setdefault(r.shard, []).append(r.slot)
    sizes = [len(s) for s in slots.values()]
    assert sum(sizes) == 500 and max(sizes) - min(sizes) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    again = sharding.shard_rows(rows.repartition(5), ["doc_id", "text"], 7)
    assert sorted(map(str, again.collect())) == sorted(map(str, dealt.collect()))
    assert sharding.shard_rows(rows.limit(0), ["doc_id", "text"], 7).count() == 0


def test_toxicity_knows_misspellings():
    # Made-up sentences; "grobnik" stands for an insult.
    dice = random.Random(5)
    plain = "some quiet words about rivers hills and long walks near home today".split()
    texts = [" ".join(dice.choices(plain, k=40)) for _ in range(200)]
    texts = [t + " grobnik" if i % 2 else t for i, t in enumerate(texts)]
    scorer = toxicity.Scorer(toxicity.fit(texts, [i % 2 for i in range(200)]))
    assert scorer.score("quiet hills " * 500 + "you grobniik") > 0.5 > scorer.score("quiet hills " * 500)
    assert scorer.score(None) == scorer.score("") == 0
    assert toxicity.Scorer(toxicity.fit([], [])).score("word") < 0.5


def test_toxicity_is_learned_from_long_texts(spark):
    # Made-up sentences; "grobnik" stands for an insult. Only long texts hold it.
    dice = random.Random(8)
    plain = "some quiet words about rivers hills and long walks near home today".split()
    rows = [(i, " ".join(dice.choices(plain, k=1500 if i % 2 else 40)) + " you grobnik" * (i % 2), i % 2) for i in range(80)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    docs, labels = table.select("doc_id", "text"), table.select("doc_id", "toxic")
    scorer = toxicity.Scorer(toxicity.fit_toxicity(docs, labels))
    assert scorer.score("you grobnik") > 0.5 > scorer.score("quiet hills and rivers")
    # No room for any text: no label is known, and nothing counts as toxic.
    assert toxicity.Scorer(toxicity.fit_toxicity(docs, labels, characters=5)).score("you grobnik") < 0.5
    assert toxicity.fit_toxicity(docs.limit(0), labels) == toxicity.fit([], [])


def test_quality_finds_junk(docs):
    dice = random.Random(6)
    good = [" ".join(dice.choices("rivers run past quiet old towns and fields".split(), k=150)) for _ in range(60)]
    junk = ["SPAM!! " * 150 for _ in range(60)]
    model = quality.fit([quality.passage_features(t) for t in good + junk], [1] * 60 + [0] * 60)
    scores = [r.score for r in quality.score_quality(docs, model).collect()]
    assert len(scores) == len(TEXTS) + 2 and all(0 <= s <= 1 and np.isfinite(s) for s in scores)
    one = lambda t: quality._forward(model, quality.passage_features(t), np.array([0]), np.zeros(len(quality.passage_features(t)), int))[-1][0]
    assert one(good[0]) > 0.5 > one(junk[0])


def test_a_worker_keeps_caches_only_for_tasks_that_use_them():
    made = []

    def coder():
        texts.kept("coder", lambda: made.append(1) or "caches")
        return lambda rows: {}

    texts.start_task(coder)
    texts.start_task(coder)
    assert made == [1] and texts._Kept.value == "caches"
    texts.start_task(lambda: lambda rows: {})
    assert texts._Kept.value is None
    texts.start_task(coder)
    assert made == [1, 1]


def test_a_very_long_word_is_encoded_in_linear_time():
    ranks = {bytes([b]): b for b in range(256)} | {b"ab": 256, b"abab": 257}
    assert len(bpe.Encoder(ranks).encode("ab" * 500_000)) == 250_000
