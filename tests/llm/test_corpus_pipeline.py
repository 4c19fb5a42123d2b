"""Stages of the corpus pipeline on made-up rows without an id or with a shared one."""

import random
from collections import Counter

import pytest

import corpus_pipeline
from tablesmith.llm import mixing, tables

SCHEMA = "doc_id long, text string, source string"


def prose(rng, n):
    return " ".join(f"w{rng.randrange(3000)}" for _ in range(n))


def test_the_mix_places_each_row_by_itself(spark):
    rng = random.Random(1)
    rows = [(None if i % 2 else i % 10, prose(rng, rng.randrange(5, 40)), "abc"[min(i % 7, 2)]) for i in range(300)]
    docs = spark.createDataFrame(rows + rows[:5], SCHEMA)
    taken = Counter()
    for r in corpus_pipeline.mixed(spark, docs, "").collect():
        taken[r.source] += len(r.text.split())
    targets = {r.source: r.target for r in mixing.document_positions(docs).select("source", "target").distinct().collect()}
    assert all(abs(taken[s] - targets[s]) <= 40 for s in "abc")


def test_one_row_of_each_group_stays(spark):
    rng = random.Random(2)
    same, other, third = prose(rng, 60), prose(rng, 60), prose(rng, 60)
    rows = [(None, same, "a"), (None, same, "b"), (3, same, "a"), (5, other, "a"), (5, other, "a"), (4, other + " more", "a"), (5, third, "a"), (None, prose(rng, 60), "a")]
    found = corpus_pipeline.one_of_each(spark, spark.createDataFrame(rows, SCHEMA), "").collect()
    assert Counter((r.doc_id, r.text) for r in found) == Counter([(None, same), (4, other + " more"), (5, third), (None, rows[-1][1])])


def test_a_document_without_an_id_is_cleared_of_benchmark_items(spark, scratch_dir):
    rng = random.Random(3)
    item = prose(rng, 40)
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    rows = [(None, prose(rng, 50) + " " + item, "a"), (7, item, "a"), (7, prose(rng, 90), "a"), (None, prose(rng, 90), None), (8, None, "a")]
    found = corpus_pipeline.without_benchmark(spark, spark.createDataFrame(rows, SCHEMA), scratch_dir).collect()
    assert {tuple(r) for r in found} == set(rows[2:])


@pytest.mark.parametrize("which", ["odd rows", "no rows"])
def test_all_stages_in_a_row(spark, scratch_dir, which):
    """Columns that stages might use themselves, NULLs in every column, repeated rows, and a benchmark passage."""
    rng = random.Random(4)
    item = prose(rng, 40)
    rows = [(i, prose(rng, rng.randrange(1, 80)), "abc"[i % 3], i, i, "x") for i in range(60)]
    rows += [(None, None, None, None, None, None), (70, "", "a", 1, 1, "x"), (71, prose(rng, 30) + " " + item, "a", 1, 1, "x"), rows[0], rows[0]]
    kind = "doc_id long, text string, source string, label int, row int, _row string"
    spark.createDataFrame(rows if which == "odd rows" else [], kind).write.parquet(f"{scratch_dir}/documents.parquet")
    labels = [(i, i % 2, 0) for i in range(0, 60, 2)] if which == "odd rows" else []
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{scratch_dir}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    docs = spark.read.parquet(f"{scratch_dir}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = tables.stored(stage(spark, docs, scratch_dir), "result")
        assert docs.columns == [c.split()[0] for c in kind.split(", ")]
    found = corpus_pipeline.run(spark, scratch_dir)
    assert {"doc_id", "n_tokens", "ids_crc32"} <= set(found.columns)
    assert found.count() == docs.count() and not {r.doc_id for r in found.collect()} & {71}
