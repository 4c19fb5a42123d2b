import hashlib
import math

import numpy as np
import pytest

from tablesmith.llm import vectorcodes


@pytest.mark.parametrize("entries, spread", [(1, 5), (3, 2), (16, 2), (16, 1000), (200, 3), (200, 1 << 27)])
def test_tree_finds_the_nearest_entry_and_settles_ties(entries, spread):
    rng = np.random.default_rng(entries + spread)
    book = rng.integers(-spread, spread + 1, (entries, 4))
    points = np.concatenate([rng.integers(-spread, spread + 1, (3000, 4)), book])
    every = ((points[:, None] - book) ** 2).sum(2)
    number, error = vectorcodes.nearest_entries(vectorcodes.access_tree(book), book, points)
    assert (number == every.argmin(1)).all() and (error == every.min(1)).all()


def plain_codes(vectors):
    """Codes and codebooks by nested loops over Python integers."""
    kept = {i: [math.floor(4096 * x) for x in v] for i, v in sorted(vectors.items()) if v and all(x is not None and math.isfinite(x) for x in v)}
    width = len(next(iter(kept.values()))) // 8
    parts = {i: [v[p * width : (p + 1) * width] for p in range(8)] for i, v in kept.items()}
    books = [[parts[i][p] for i in list(parts)[:16]] for p in range(8)]

    def nearest(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, e)), n) for n, e in enumerate(book))

    for _ in range(6):
        for p in range(8):
            chosen = {}
            for own in parts.values():
                chosen.setdefault(nearest(own[p], books[p])[1], []).append(own[p])
            books[p] = [[sum(x) // len(chosen[n]) for x in zip(*chosen[n])] if n in chosen else e for n, e in enumerate(books[p])]
    digest = hashlib.sha256(",".join(str(x) for b in books for e in b for x in e).encode()).hexdigest()
    found = {i: [nearest(own[p], books[p]) for p in range(8)] for i, own in parts.items()}
    return {i: ("".join(f"{n:02x}" for _, n in f), sum(d for d, _ in f), digest) for i, f in found.items()}


def test_job_equals_a_plain_computation(spark, odd):
    rows = spark.read.parquet(f"{odd}/embeddings.parquet").collect()
    expected = plain_codes({r.vec_id: r.embedding for r in rows})
    found = vectorcodes.vector_codes_job(spark, odd).collect()
    assert {r.vec_id: (r.code, r.error, r.codebooks_sha256) for r in found} == expected and len(found) == len(expected)
    labels, totals = {r.vec_id: r.label for r in rows}, {}
    for i, (_, error, _) in expected.items():
        totals[labels[i]] = totals.get(labels[i], 0) + error
    assert all(r.label_error == totals[labels[r.vec_id]] for r in found)


def test_odd_vectors_few_rows_and_no_rows(spark, scratch_dir):
    nan, inf = float("nan"), float("inf")
    rows = [(1, None, 1), (2, [0.1] * 8, None), (3, [nan] * 8, 1), (4, [0.1, None] * 4, 1), (5, [inf] * 8, 1), (6, [-0.2] * 8, None), (6, [-0.2] * 8, None), (7, [], 1), (8, [1e30] * 8, 1)]
    for name, some in (("few", rows), ("none", [])):
        spark.createDataFrame(some, "vec_id long, embedding array<float>, label int").write.parquet(f"{scratch_dir}/{name}/embeddings.parquet")
    found = vectorcodes.vector_codes_job(spark, f"{scratch_dir}/few").collect()
    assert sorted((r.vec_id, r.error) for r in found) == [(2, 0), (6, 0), (6, 0), (8, 0)] and len({r.code for r in found}) == 3
    assert vectorcodes.vector_codes_job(spark, f"{scratch_dir}/none").count() == 0
