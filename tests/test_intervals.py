"""Trees as ranges of numbers, against plain walks."""

import random

from tablesmith.operators.intervals import counts_below, tree_ranges


def reached(links, start):
    found, open_ = set(), [start]
    while open_:
        node = open_.pop()
        new = [c for c, p in links.items() if p == node and c != start and c not in found]
        found.update(new)
        open_ += new
    return found


def test_a_chain_of_ten_thousand_nodes(spark):
    n = 10_000
    chain = spark.createDataFrame([(i, i - 1 if i else None) for i in range(n)], "id long, parent_id long")
    rows = tree_ranges(chain).collect()
    assert sorted((r.id, r.first_no, r.last_no, r.level) for r in rows) == [(i, i + 1, n, i) for i in range(n)]


def test_cycles_have_no_range_but_count_their_members(spark):
    rng = random.Random(2)
    links = {i: rng.choice([None, 999, *range(i)]) if i else None for i in range(60)}
    links |= {100: 102, 101: 100, 102: 101, 103: 100, 104: 103, 105: 105, 106: 105}  # two cycles with nodes below them
    adj = spark.createDataFrame(list(links.items()), "id long, parent_id long")
    ranges = {r.id: (r.first_no, r.last_no) for r in tree_ranges(adj).collect()}
    assert set(ranges) == set(range(60)) and sorted(f for f, _ in ranges.values()) == list(range(1, 61))
    for m, (first, last) in ranges.items():
        assert {e for e, (f, _) in ranges.items() if first < f <= last} == reached(links, m)
    assert {r.id: r.below for r in counts_below(adj).collect()} == {i: len(reached(links, i)) for i in links}
    assert tree_ranges(adj.limit(0)).count() == counts_below(adj.limit(0)).count() == 0
