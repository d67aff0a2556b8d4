"""Near duplicates, benchmark leaks, personal data and neighbours against brute force."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

import corpus_pipeline
from aerolog.llm import decontamination, near_duplicates, nearest, personal_data, shingle_sets
from aerolog.llm.components import components
from pyspark.sql import functions as F


def _text(dice, n, letters=4):
    return " ".join("".join(dice.choices("abcdefgh", k=letters)) for _ in range(n))


def test_components(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(1, 30)] + [(50, 40), (40, 50), (60, 60)], "a long, b long")
    found = {r.node: r.component for r in components(links).collect()}
    assert found == {i: 1 for i in range(1, 31)} | {40: 40, 50: 40}


@pytest.mark.parametrize("similar", [80, 85])
def test_near_duplicates_equal_brute_force(spark, monkeypatch, similar):
    monkeypatch.setattr(shingle_sets, "BLOCK", 20)
    dice = random.Random(2)
    rows = [(0, None), (1, ""), (2, "two words"), (3, "TWO  words"), (4, "one")]
    base = _text(dice, 120)
    for i in range(10, 60):  # more near copies than a short list holds
        words = base.split()
        for _ in range(dice.randint(0, 3)):
            words[dice.randrange(len(words))] = "zz" + str(dice.randrange(99))
        rows.append((i, " ".join(words)))
    far = base.split()  # two that are similar to each other, but not to the long list's typical member
    far[10:110:20] = ["far"] * 5
    rows += [(90, " ".join(far)), (91, " ".join(far[:-1] + ["end"]))]
    between = _text(dice, 100).split()  # 86 of 106 shingles are shared: similar at 80%, not at 85%
    rows += [(95, " ".join(between)), (96, " ".join(between[:30] + ["other"] + between[31:70] + ["other"] + between[71:]))]
    rows += [(i, _text(dice, 40)) for i in range(60, 80)] + [rows[-1], (None, base)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    sets = {}
    for i, text in rows:
        words = (text or "").lower().split()
        sets[i] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    parent = {i: i for i in sets if i is not None}
    changed = True
    while changed:
        changed = False
        for a in parent:
            for b in parent:
                if parent[b] < parent[a] and sets[a] and 100 * len(sets[a] & sets[b]) >= similar * len(sets[a] | sets[b]):
                    parent[a], changed = parent[b], True
    assert parent[90] == parent[91] == 90 and parent[96] == (95 if similar == 80 else 96)
    found = near_duplicates.near_duplicates(docs, similar=similar).collect()
    assert len(found) == len(rows)
    assert {r.doc_id: r.component_id for r in found if r.doc_id is not None} == parent
    assert near_duplicates.near_duplicates(docs.limit(0)).count() == 0


def test_different_texts_under_one_id_are_different_documents(spark):
    dice = random.Random(3)
    base, alone = _text(dice, 60), _text(dice, 60)
    rows = [(1, base), (2, base + " end"), (2, alone), (3, base + " end of it"), (4, alone + " end"), (4, _text(dice, 60))]
    docs = spark.createDataFrame([(i, t, "en", "s", 0) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, "").collect()
    assert sorted((r.doc_id, r.text) for r in kept) == sorted([rows[0], rows[2], rows[5]])


def test_texts_of_single_documents_are_not_shuffled(spark):
    dice = random.Random(5)
    base, alone = _text(dice, 60), [_text(dice, 60) for _ in range(4)]
    rows = [(1, base), (2, base + " end"), (3, alone[0]), (4, alone[1]), (4, alone[1]), (5, None), (None, alone[2]), (None, alone[2]), (6, alone[3])]
    docs = spark.createDataFrame([(i, t, "en", "s", 0) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if the tables were large
    try:
        kept = corpus_pipeline.keep_one_of_each_group(spark, docs, "")
        plan = kept._jdf.queryExecution().executedPlan().toString().splitlines()
        found = [(r.doc_id, r.text) for r in kept.collect()]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert sorted(found, key=repr) == sorted([row for i, row in enumerate(rows) if i not in (1, 4)], key=repr)
    top = next(line for line in plan if "Union" in line)
    single = [line for line in plan if line.startswith(" " * top.index("Union") + ":")]
    assert single and not any("SortMergeJoin" in line for line in single)


def test_benchmark_overlaps(spark, monkeypatch):
    dice = random.Random(4)
    item = _text(dice, 14)
    words = item.split()
    docs = [(1, _text(dice, 30) + " " + item.upper() + ". end"), (2, " ".join(words[:9])), (3, "say Short Item now"),
            (4, None), (5, " ".join(words[2:12]) + " " + " ".join(words[2:12]))]
    items = [("a", item), ("b", "short item"), ("c", None), (None, ""), ("a", item)]
    bench = spark.createDataFrame(items, "item_id string, text string")
    table = spark.createDataFrame(docs, "doc_id long, text string")
    for limit in (4_000_000, 40):  # one block, then several
        monkeypatch.setattr(decontamination, "BLOCK_BYTES", limit)
        found = decontamination.benchmark_overlaps(table, bench)
        got = {r.doc_id: (r.n_words, r.hit, r["items"]) for r in found.withColumn("hit", decontamination.words_hit(F.col("hits"))).collect()}
        assert got == {1: (45, 14, ["a"]), 2: (9, 0, []), 3: (4, 2, ["b"]), 4: (0, 0, []), 5: (20, 20, ["a"])}
    assert decontamination.benchmark_overlaps(table, bench.limit(0)).where(F.size("hits") > 0).count() == 0


def test_personal_data(spark):
    # Made-up addresses and numbers in odd surroundings.
    texts = [None, "", "ü a@b.co_d@e.fr x@y @z.com", "1.2.3.4.5.6.7.8 and 300.1.1.1", "4111 1111-1111 1111, 4111111111111112",
             "+1 (555) 010-9999 or +12", "9" * 20_000, "a" * 50_000 + "@", "+1" + " " * 5000]
    plain = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
             "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.s for r in personal_data.find_personal_data(docs).select(
        "doc_id", personal_data.spans_text(F.col("base_spans")).alias("s")).collect()}
    for i in (2, 3, 5):
        want = sorted((m.start(), k, m.end()) for k, p in plain.items() for m in re.finditer(p, texts[i])
                      if not (k == "ip" and "300" in m[0]) and not (k == "phone" and len(m[0]) < 10))
        assert found[i] == ",".join(f"{k}:{s}:{e}" for s, k, e in want)
    assert found[4] == "card:0:19" and found[0] == found[1] == found[6] == found[7] == found[8] == ""


def test_words_that_disclose_an_address_are_removed(spark):
    dice = random.Random(8)
    rows = [(i, f"{_text(dice, 5)} Quillon q@mail.example {_text(dice, 5)}") for i in range(5)]
    rows += [(i, _text(dice, 30)) for i in range(5, 60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = personal_data.find_personal_data(docs).select(
        "doc_id", personal_data.redacted(F.col("text"), F.col("spans")).alias("t")).collect()
    assert all(("[TERM] [EMAIL]" in r.t) == (r.doc_id < 5) for r in found)


def _without_personal_data(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = personal_data.find_personal_data(docs).select(
        "doc_id", personal_data.redacted(F.col("text"), F.col("spans")).alias("t")).collect()
    return {r.doc_id: r.t for r in found}


def test_words_far_from_an_address_and_repeated_ones_disclose_it(spark):
    # Made-up name and address.
    dice = random.Random(12)
    rows = [(i, f"Quillon {_text(dice, 30, 9)} q@mail.example {_text(dice, 5, 9)} Quillon, Quillon") for i in range(3)]
    rows += [(i, _text(dice, 30, 9)) for i in range(3, 300)]
    found = _without_personal_data(spark, rows)
    assert all(found[i].count("[TERM]") == 3 and "Quillon" not in found[i] for i in range(3))


def test_entities_seen_once_or_twice_are_disclosed(spark):
    # Made-up names, addresses and numbers.
    dice = random.Random(11)
    rows = [(1, f"Quillon {_text(dice, 20, 9)} j.quillon@mail.example"), (2, f"{_text(dice, 9, 9)} 4111111111111111 {_text(dice, 9, 9)} x1111"),
            (3, f"Zorvane {_text(dice, 20, 9)} 10.1.2.3"), (4, f"10.1.2.3 {_text(dice, 20, 9)} Zorvane")]
    copied = _text(dice, 60, 9)
    rows += [(5, f"{copied} 10.7.7.7"), (6, f"{copied} 10.7.7.7 end")]
    rows += [(i, _text(dice, 30, 9)) for i in range(10, 300)]
    found = _without_personal_data(spark, rows)
    assert found[1].startswith("[TERM] ") and found[1].endswith(" [EMAIL]") and found[2].endswith(" x[TERM]")
    assert found[3].startswith("[TERM] ") and found[4].endswith(" [TERM]")
    assert sum(t.count("[TERM]") for t in found.values()) == 4 and found[5] == f"{copied} [IP]"


def test_neighbours(spark):
    random_numbers = np.random.default_rng(1)
    vectors = random_numbers.normal(size=(400, 8)).round(3)
    vectors[100:140] = vectors[100]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(500, None), (600, [0.0] * 8), (700, [float("nan")] * 8), (800, [1.0]), (900, [None] * 8)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = {}
    for r in nearest.nearest_neighbours(table, "vec_id % 20 = 0").orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append(r.vec_id)
    assert sorted(found) == list(range(0, 400, 20))
    right = 0
    for q, answers in found.items():
        distance = np.sqrt(((vectors - vectors[q]) ** 2).sum(axis=1))
        distance[q] = np.inf
        right += len(set(answers) & set(np.lexsort((np.arange(400), distance))[:10].tolist()))
    assert right >= 0.9 * 10 * len(found) and found[120][:3] == [100, 101, 102]
    assert nearest.nearest_neighbours(table.limit(0), "true").count() == 0


def test_documents_without_any_known_language_are_kept(spark):
    rows = [(1, "some words", None), (2, None, None), (3, "12 !?", None), (4, "été", None)]
    docs = spark.createDataFrame([(*r, "s", 0) for r in rows], "doc_id long, text string, lang string, source string, n_chars long")
    kept = corpus_pipeline.keep_known_languages(spark, docs, "").collect()
    assert sorted((r.doc_id, r.lang) for r in kept) == [(1, None), (4, None)]


def test_pipeline_keeps_clean_documents(spark, scratch):
    dice = random.Random(9)
    leak = _text(dice, 12)
    rows = [(1, _text(dice, 50)), (2, None), (3, _text(dice, 30) + " " + leak), (4, "me@mail.example " + _text(dice, 40))]
    rows += [(5, rows[0][1]), rows[0]]
    spark.createDataFrame([(i, t, "en", "s", 0) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    found = corpus_pipeline.run(spark, scratch)
    assert sorted(r.doc_id for r in found.collect()) == [1, 4]


def test_each_vector_length_is_searched(spark):
    dice = np.random.default_rng(3)
    rows = [(i, dice.normal(size=3 if i % 3 else 5).tolist()) for i in range(60)] + [(60, [1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = {}
    for r in nearest.nearest_neighbours(table, "vec_id % 10 = 0", most=4).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append(r.vec_id)
    by_id = {i: np.array(v) for i, v in rows}
    assert found == {q: sorted((i for i in by_id if i != q and len(by_id[i]) == len(by_id[q])),
                               key=lambda i: np.linalg.norm(by_id[i] - by_id[q]))[:4] for q in range(0, 60, 10)}


def test_words_are_counted_once_in_each_distinct_text_without_shuffling_them(spark):
    texts = ["alpha beta Alpha", "alpha beta Alpha", "alpha gamma", None, ""]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("_row", F.xxhash64("text"))
    terms = spark.createDataFrame([("alpha",), ("beta",), ("alpha",), ("delta",)], "term string")
    found = personal_data._texts_holding(rows, terms, "text")
    assert sorted((r.term, r.everywhere) for r in found.collect()) == [("alpha", 2), ("beta", 1)]
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert not re.search(r"hashpartitioning\((term#\d+, _row|_row#\d+L, term)", plan)
