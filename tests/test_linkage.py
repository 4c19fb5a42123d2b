"""People found in spite of typing errors, groups of links, and distributions, against plain computations."""

import random

from pyspark.sql import functions as F

from tablesmith.operators.components import components
from tablesmith.operators.distributions import yearly_shifts
from tablesmith.operators.linkage import linked_people


def one_error(a, b):
    """Whether one character was inserted, removed or replaced, or two neighbours swapped."""
    if abs(len(a) - len(b)) > 1:
        return False
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[i + 1:] == b[i + 1:] or a[i + 1:] == b[i:] or a[i:] == b[i + 1:] or (a[i:i + 2] == b[i:i + 2][::-1] and a[i + 2:] == b[i + 2:])


def groups(n, links):
    least, changed = list(range(n)), True
    while changed:
        changed = False
        for a, b in links:
            low = min(least[a], least[b])
            changed |= least[a] != low or least[b] != low
            least[a] = least[b] = low
    return least


def test_links_equal_those_of_all_pairs(spark):
    """Names and addresses are made up, from few letters so that many are one error apart."""
    rng = random.Random(4)
    rows = [(i, rng.choice(["Ann Lee", "ann　lee", "Bo", " b o"]), "".join(rng.choice("ab😀@") for _ in range(rng.randrange(1, 7)))) for i in range(150)]
    rows += [(150, "Ann Lee", None), (151, "Ann Lee", "  "), (152, None, "a"), (153, "Cy", "x"), (154, "cy", "X "), (155, "Cy", "yyy")]
    names = ["".join((n or "").lower().split()) for _, n, _ in rows]
    mails = [(m or "").strip().lower() for _, _, m in rows]
    links = [(a, b) for a in range(len(rows)) for b in range(a) if rows[a][1] and names[a] == names[b] and mails[a] and mails[b]
             and (mails[a] == mails[b] or one_error(mails[a], mails[b]))]
    least = groups(len(rows), links)
    expected = sorted(sorted(i for i in range(len(rows)) if least[i] == g) for g in set(least) if least.count(g) > 1)
    found = linked_people(spark.createDataFrame(rows, "id int, member_name string, email string"))
    people = found.groupBy("person").agg(F.sort_array(F.collect_list("id")).alias("ids")).collect()
    assert sorted(r.ids for r in people) == expected


def test_components_of_chains_and_stars(spark):
    rng = random.Random(1)
    links = [(i, i + 1) for i in range(100)] + [(200, i) for i in range(201, 260)] + [(rng.randrange(300, 400), rng.randrange(300, 400)) for _ in range(60)] + [(500, 500)]
    least = groups(501, links)
    linked = {i for a, b in links if a != b for i in (a, b)}
    found = components(spark.createDataFrame(links, "a long, b long")).collect()
    assert sorted((r.id, r.component) for r in found) == sorted((i, least[i]) for i in linked)


def test_distances_between_years(spark):
    rows = [("same", y, v) for y in (1, 2) for v in (1, 2, 3)] + [("apart", y, v + 10 * y) for y in (1, 4) for v in (1, 2)]
    rows += [("half", 1, 1), ("half", 1, 2), ("half", 2, 2), ("half", 3, None), ("alone", 1, 5), ("none", None, 5)]
    values = spark.createDataFrame(rows * 2, "name string, year int, value int")
    assert sorted(tuple(r) for r in yearly_shifts(values, ["name"]).collect()) == [("apart", 1, 4, 1.0), ("half", 1, 2, 0.5), ("same", 1, 2, 0.0)]
