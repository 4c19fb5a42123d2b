import random

import numpy as np
import pytest

from tablesmith.llm import neardup, tables


def shingle_set(text, width):
    words = [w for w in (text or "").translate(str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ\t\n\r\v\f", "abcdefghijklmnopqrstuvwxyz     ")).split(" ") if w]
    return {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def brute_force(rows, width, part):
    """Smallest id reachable over links between any two rows."""
    sets = [shingle_set(t, width) for _, t in rows]
    least = [i for i, _ in rows]
    changed = True
    while changed:
        changed = False
        for a in range(len(rows)):
            for b in range(len(rows)):
                if sets[a] and sets[b] and least[b] < least[a] and 100 * len(sets[a] & sets[b]) >= part * len(sets[a] | sets[b]):
                    least[a], changed = least[b], True
    return {i: (len(s), c) for (i, _), s, c in zip(rows, sets, least)}


def edited_texts():
    """Made-up texts: families whose members differ in a few words, and odd ones."""
    rng = random.Random(1)
    rows = [(900, None), (901, ""), (902, " \t "), (903, "One two"), (904, "one  TWO"), (905, "one"), (906, "é" * 5000)]
    for family in range(12):
        words = [f"w{rng.randrange(3000)}" for _ in range(rng.choice([8, 20, 60, 300]))]
        for member in range(12):
            own = list(words)
            for _ in range(rng.choice([0, 0, 1, 1, 2, 3, len(own) // 4])):
                own[rng.randrange(len(own))] = f"x{rng.randrange(3000)}"
            rows.append((family * 12 + member, " ".join(own)))
    return rows


@pytest.mark.parametrize("width, part, block", [(3, 85, 1000), (5, 80, 1000), (3, 85, 4)])
def test_components_are_those_of_all_pairs(spark, monkeypatch, width, part, block):
    """A small block makes groups large, so that their first member is compared before the rest."""
    monkeypatch.setattr(neardup, "BLOCK", block)
    rows = edited_texts()
    found = neardup.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), width, part).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == brute_force(rows, width, part)
    assert all(r.kept == (r.doc_id == r.component_id) for r in found) and len(found) == len(rows)


def test_no_rows_missing_ids_and_repeated_rows(spark):
    assert neardup.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    text = "a text of a few more words than five"
    rows = [(None, text), (3, text), (3, text), (4, "another one"), (4, "and one more text")]
    found = neardup.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0, r.kept) for r in found) == [(0, 0, True), (3, 0, False), (3, 0, False), (4, 4, True), (4, 4, True)]


@pytest.mark.parametrize("most, others", [(1 << 24, 1500), (64, 20_000)])
def test_few_texts_are_fetched_besides_those_of_the_candidates(spark, monkeypatch, most, others):
    """With too few marks more rows come along, but none is lost."""
    monkeypatch.setattr(tables, "MOST_MARKS", most)
    rows = spark.range(-10_000, 10_000)
    found = {r.id for r in tables.likely_in(rows, rows.where("id % 20 = 0"), "id").collect()}
    assert found >= set(range(-10_000, 10_000, 20)) and len(found) <= 1000 + others


@pytest.mark.parametrize("size", [10, 100, 3000])
def test_estimates_lie_near_the_similarity(size):
    rng = np.random.default_rng(size)
    errors = []
    for _ in range(50):
        union = np.unique(rng.integers(0, 2**63, size).astype(np.uint64))
        a, b = union[: size * 9 // 10], union[size // 10 :]
        levels = neardup.levels(np.array([len(a), len(b)]))
        errors.append(neardup.estimate(neardup.sketch(a), neardup.sketch(b), *levels) - 0.8)
    assert abs(np.mean(errors)) < 0.05
