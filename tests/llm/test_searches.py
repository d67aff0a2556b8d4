"""Lexical search, hard negatives and the n-gram join against plain versions."""

from __future__ import annotations

import pathlib
import random

import numpy as np
import pytest

from aerolog.llm import lexical_search, shingle_sets
from aerolog.llm.hard_negatives import hard_negatives
from conftest import duck_over


def test_benchmark_matches_equal_sql(spark, tables_dir):
    found = [tuple(r) for r in lexical_search.benchmark_matches(spark, tables_dir).collect()]
    assert found
    assert sorted(found) == sorted(duck_over(tables_dir).sql(lexical_search.BENCHMARK_MATCHES_SQL).fetchall())


@pytest.mark.parametrize("at_once", [1_000_000, 3])
def test_search_of_odd_rows(spark, monkeypatch, at_once):
    monkeypatch.setattr(lexical_search, "TERMS_AT_ONCE", at_once)
    docs = [(i, "red green") for i in range(30, 0, -1)] + [(40, "RED\x00green blue"), (41, None), (42, ""), (None, "red red red"),
                                                         (43, "été Été"), (44, "x " * 200_000 + "red"), (40, "RED\x00green blue")]
    table = spark.createDataFrame([(i, t, 1, "z") for i, t in docs], "doc_id long, text string, n int, bag string")
    items = spark.createDataFrame([(1, "red, green!"), (1, "red, green!"), (2, None), (3, "?"), (4, "Été"), (5, "blue blue"), (None, "été")],
                                  "item_id long, text string")
    found = {}
    for r in lexical_search.search(table, items).collect():
        found.setdefault(r.item_id, []).append((r.rank, r.doc_id))
    assert {k: sorted(v) for k, v in found.items()} == {
        1: [(i, i) for i in range(1, 11)], 4: [(1, 43)], 5: [(1, 40), (2, 40)], None: [(1, 43)]}
    for empty in (lexical_search.search(table.limit(0), items), lexical_search.search(table, items.limit(0))):
        assert empty.columns == ["item_id", "rank", "doc_id", "score"] and empty.count() == 0


def _plain_negatives(rows, anchors, percent=80):
    """Every pair scored, for ids that don't repeat."""
    usable = {i: (label, [int(np.floor(256 * x)) for x in v]) for i, v, label in rows
              if i is not None and label is not None and v is not None and all(x is not None and np.isfinite(x) for x in v)}
    found = []
    for a in usable.keys() & anchors:
        label, own = usable[a]
        scores = sorted((-sum(x * y for x, y in zip(own, v, strict=True)), i, other) for i, (other, v) in usable.items()
                        if i != a and len(v) == len(own))
        for s, p, _ in [x for x in scores if x[2] == label][:5]:
            fit = [x for x in scores if x[2] != label and percent * -s <= 100 * -x[0] <= 100 * -s][:5]
            found += [(a, p, rank, i, -s, -n) for rank, (n, i, _) in enumerate(fit, 1)]
    return sorted(found)


@pytest.mark.parametrize("components", [8_000_000, 300])
def test_hard_negatives_equal_brute_force(spark, monkeypatch, components):
    monkeypatch.setattr("aerolog.llm.hard_negatives.COMPONENTS_AT_ONCE", components)
    monkeypatch.setattr("aerolog.llm.hard_negatives.ANCHOR_COMPONENTS", components)
    dice = np.random.default_rng(5)
    centres = dice.normal(size=(6, 8))
    rows = [(i, [float(x) for x in (centres[i % 6] + dice.normal(size=8) * 0.4) * dice.uniform(0.2, 3)], int(dice.integers(3)))
            for i in range(600)]
    rows += [(1000 + i, rows[i][1], 2 - rows[i][2] % 2) for i in range(40)]  # ties
    rows += [(2000, None, 1), (2001, [1.0, None] * 4, 1), (2002, [float("inf")] + [1.0] * 7, 1), (2003, [1.0] * 8, None), (None, [1.0] * 8, 1),
             (2010, [0.0] * 8, 1), (2020, [0.0] * 8, 2), (2030, [1.0, 2.0], 1), (2031, [1.0, 2.0], 1), (2032, [1.0, 1.9], 2), (2040, [], 0)]
    table = spark.createDataFrame([(*r, "x", 0.5) for r in rows], "vec_id long, embedding array<double>, label int, vector string, score double")
    found = hard_negatives(table, "vec_id % 10 = 0").collect()
    want = _plain_negatives(rows, {i for i, *_ in rows if i is not None and i % 10 == 0})
    assert sorted(tuple(r) for r in found) == want and len(want) > 500


def test_hard_negatives_of_repeated_and_missing_rows(spark):
    schema = "vec_id long, embedding array<float>, label int"
    rows = [(0, [1.0, 0.0], 1), (1, [1.0, 0.1], 1), (2, [0.9, 0.0], 2), (2, [0.9, 0.0], 2), (0, [1.0, 0.0], 1)]
    found = hard_negatives(spark.createDataFrame(rows, schema), "vec_id = 0").collect()
    assert [(r.positive_id, r.rank, r.negative_id) for r in found] == [(1, 1, 2)]
    assert hard_negatives(spark.createDataFrame([], schema), "vec_id = 0").count() == 0


def _plain_groups(rows, words, similar):
    """The smallest id that each id reaches, all pairs compared."""
    sets = {}
    for i, text in rows:
        w = (text or "").encode().lower().split()
        sets[i] = {tuple(w[k:k + words]) for k in range(max(1, len(w) - words + 1))} if w else set()
    least = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in least:
            for b in least:
                if least[b] < least[a] and sets[a] and 100 * len(sets[a] & sets[b]) >= similar * len(sets[a] | sets[b]):
                    least[a], changed = least[b], True
    return least, {i: len(s) for i, s in sets.items()}


def test_pairs_with_too_many_differences_are_dropped_without_their_texts(spark):
    dice = np.random.default_rng(6)
    values = lambda n: dice.integers(-2**63, 2**63, n, np.int64)
    base, pairs = values(400), []
    sets = [base]
    for shared in (400, 380, 368, 300, 100, 0):  # 368 of 432 are 85 percent
        pairs.append((0, len(sets)))
        sets.append(np.concatenate([base[:shared], values(400 - shared)]))
    rows = [(i, len(s), shingle_sets.parity_of(s)) for i, s in enumerate(sets)]
    found = shingle_sets.possible_pairs(spark.createDataFrame(pairs, "a long, b long"),
                                        spark.createDataFrame(rows, "node long, n long, parity array<long>"), 85)
    assert sorted(r.b for r in found.collect()) == [1, 2, 3]
