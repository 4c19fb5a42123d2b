"""Each text operator on small made-up rows: odd ones, and results that a plain computation gives as well."""

import hashlib
import math
import os
import random
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tablesmith.llm import arrays, contexttree, decontamination, fingerprints, language, mixing, neardup, quality, records, sharding, toxicity

WORDS = ("the river runs past old mills and quiet fields where people mend nets talk about weather "
         "carry bread home count boats write letters plant beans follow roads watch lamps").split()


def prose(rng, n, words=WORDS):
    return " ".join(rng.choice(words) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """NULLs in every column, empty and long texts, repeated rows, and columns named like those that operators add."""
    rng = random.Random(3)
    rows = [(i, prose(rng, 5 + i * 3), "en", f"s{i % 4}") for i in range(30)]
    rows += [rows[5], rows[5], (None, "no id", None, None), (40, None, "en", "s0"), (41, "", None, "s1"), (41, "\t", "de", None), (42, prose(rng, 30_000), "en", "s2")]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    return frame.withColumns({c: F.lit(1) for c in ("size", "key", "id", "shard", "slot", "score", "chunk", "row")})


def test_every_operator_takes_odd_rows_and_empty_tables(spark, docs):
    labels = spark.createDataFrame([(1, 1), (2, 0), (2, 1), (None, 1), (3, None), (4, 0)], "doc_id long, quality int")
    benchmark = spark.createDataFrame([(1, prose(random.Random(9), 30, [f"w{i}" for i in range(500)])), (2, None), (3, "")], "item_id long, text string")
    for rows in (docs, docs.where("false")):
        n = rows.count()
        assert neardup.near_duplicates(rows).count() == n
        assert quality.scored(rows, quality.train(rows, labels, "quality")).where("score between 0 and 1").count() == n
        assert toxicity.scored(rows, toxicity.train(rows, labels, "quality")).where("score between 0 and 1").count() == n
        assert language.identified(rows, language.train(rows)).where("lang_pred is not null").count() == n
        assert contexttree.scores(rows.withColumn("trains", F.lit(True))).where("score < 0 or n_bytes = 1").count() == n
        assert fingerprints.with_next(rows).count() == n
        assert mixing.document_positions(rows).count() == n
        assert decontamination.leaks(rows, benchmark).count() == 0
        assert decontamination.leaks(rows, benchmark.where("false")).count() == 0


def test_shards_are_near_equal_and_gapless(docs):
    placed = sharding.range_shards(docs.select(F.col("doc_id").alias("key"), sharding.text_bytes().alias("size")).where("size < 1000"), 4).collect()
    sizes, slots = defaultdict(int), defaultdict(list)
    for r in placed:
        sizes[r.shard] += r.size
        slots[r.shard].append(r.slot)
    assert max(sizes.values()) - min(sizes.values()) < 1000
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_mix_comes_near_the_targets(spark):
    rng = random.Random(4)
    rows = [(i, prose(rng, rng.randrange(5, 40)), "abc"[min(i % 10, 2)]) for i in range(600)]
    found = mixing.document_positions(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    for source in "abc":
        own = [r for r in found if r.source == source]
        assert abs(sum(len(r.positions) * r.size for r in own) - own[0].target) <= 40
        assert max(len(r.positions) for r in own) <= 3


def test_equal_texts_have_equal_fingerprints_and_edits_are_near(spark):
    rng = random.Random(5)
    text = prose(rng, 400, [f"w{i}" for i in range(2000)])
    rows = spark.createDataFrame([(text, text, text[:2000] + " changed " + text[2009:], prose(rng, 400, [f"v{i}" for i in range(2000)]))], "a string, b string, c string, d string")
    a, b, c, d = (fingerprints.anchors(F.col(x)) for x in "abcd")
    same, edited, other = rows.select(fingerprints.likeness(a, b), fingerprints.likeness(a, c), fingerprints.likeness(a, d)).first()
    assert same == 1 and 0.9 < edited < 1 and other < 0.05


def test_texts_on_either_side_of_the_short_length_are_compared(spark):
    text = prose(random.Random(12), 200, [f"w{i}" for i in range(2000)])
    rows = spark.createDataFrame([(text[:395], text[:405], text[:600])], "a string, b string, c string")
    a, b, c = (fingerprints.anchors(F.col(x)) for x in "abc")
    near, part = rows.select(fingerprints.likeness(a, b), fingerprints.likeness(c, a)).first()
    assert near > 0.8 and part > 0.5


def plain_anchors(units):
    """For each chosen k-mer, its units and its distance from the one before, by plain loops over the same word hashes."""
    pairs = [a[1] ^ ((b[1] << 1) + 2**63) % 2**64 - 2**63 for a, b in zip(units, [*units[1:], ("", 0)])]
    k, found, before = fingerprints.K, [], None
    for at in range(max(len(units) - k, 0) + 1 if units else 0):
        inside = pairs[at:at + k - fingerprints.INNER + 1]
        if len(units) < k or min(inside) in (inside[0], inside[-1]):
            found.append((*[u[0] for u in units[at:at + k]], at - (at if before is None else before)))
            before = at
    return list(dict.fromkeys(found))


def test_anchors_are_those_of_a_plain_search(spark):
    """Texts of no, one, few and many units, with repeated words, and one without spaces."""
    rng = random.Random(14)
    split = [[], ["one"], "a b c d".split(), "a b c d e".split(), ["a"] * 40, [rng.choice(WORDS) for _ in range(300)], list("日本語の文章は空白を使わない")]
    texts = [("" if u and u[0] == "日" else " \n").join(u) for u in split]
    rows = spark.createDataFrame([(i, t, u) for i, (t, u) in enumerate(zip(texts, split))], "id int, text string, units array<string>")
    found = rows.select("id", "units", fingerprints.anchors(F.col("text")).alias("anchors"), F.transform("units", lambda u: F.xxhash64(u)).alias("hashes"))
    seen = {}
    for r in found.collect():
        plain = plain_anchors(list(zip(r.units, r.hashes)))
        assert len(r.anchors) == len(plain)
        # one hash for each k-mer and distance, in all texts
        assert all(seen.setdefault(p, a) == a for p, a in zip(plain, r.anchors))
    assert len(set(seen.values())) == len(seen)


def test_moved_text_is_recognised_at_every_length(spark):
    text = prose(random.Random(13), 900, [f"w{i}" for i in range(2000)])
    before = prose(random.Random(15), 200, [f"v{i}" for i in range(2000)])
    near = fingerprints.likeness(fingerprints.anchors(F.col("a")), fingerprints.anchors(F.col("b")))
    moved, cut = (r[0] for r in spark.createDataFrame([(0, text, before + " " + text), (1, text[:398], text[:402])], "i int, a string, b string").orderBy("i").select(near).collect())
    assert moved > 0.85 and cut > 0.9


def test_each_document_is_held_against_the_next(spark, scratch_dir):
    rng = random.Random(16)
    texts = {1: prose(rng, 60), 2: None, 3: "", 5: prose(rng, 21), 8: prose(rng, 7) + " ø𝄞", 13: "x"}
    spark.createDataFrame(list(texts.items()), "doc_id long, text string").write.parquet(f"{scratch_dir}/documents.parquet")
    ids = sorted(texts, reverse=True)
    found = {r.doc_id: r for r in fingerprints.document_fingerprints_job(spark, scratch_dir).collect()}
    assert sorted(found) == sorted(texts)
    for i, following in zip(ids, ids[1:] + ids[:1]):
        own, other = texts[i] or "", texts[following] or ""
        edited = own[:len(own) - len(own) // 2] + other[:len(own) // 2]
        assert (found[i].n_chars, found[i].edited_sha256) == (len(own), hashlib.sha256(edited.encode()).hexdigest())
        assert (found[i].near_next == 1) == (own == other)


def test_benchmark_items_are_found_with_words_changed(spark):
    rng = random.Random(6)
    words = [f"w{i}" for i in range(3000)]
    items = [prose(rng, 40, words) for _ in range(20)]
    changed = items[3].split()
    changed[7], changed[20] = "other", "words"
    rows = [(i, prose(rng, 300, words)) for i in range(60)] + [(100, prose(rng, 50, words) + " " + items[2]), (101, " ".join(changed) + " " + prose(rng, 90, words))]
    found = decontamination.leaks(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(list(enumerate(items)), "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(100, 2), (101, 3)}


def test_a_match_may_lack_the_rarest_words_of_an_item_that_is_common(spark):
    """A third of the documents copy the item; some of the copies, and the changed one, lack six of its words."""
    rng = random.Random(11)
    words = [f"w{i}" for i in range(3000)]
    item = [f"x{i}" for i in range(40)]
    fewer = " ".join(w if i % 5 else "other" for i, w in enumerate(item[:30])) + " " + " ".join(item[30:])
    rows = [(i, prose(rng, 50, words) + " " + (fewer if i % 9 == 0 else " ".join(item) if i % 3 == 0 else prose(rng, 40, words))) for i in range(90)]
    found = decontamination.leaks(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame([(1, " ".join(item))], "item_id long, text string"))
    assert {r.doc_id for r in found.collect()} == set(range(0, 90, 3))


def test_short_items_are_found(spark):
    rows = [(1, "one two three " * 20), (2, "a zorg b c d"), (3, "a zorg quib c d")]
    found = decontamination.leaks(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame([(1, "zorg quib")], "item_id long, text string"))
    assert [r.doc_id for r in found.collect()] == [3]


def test_word_frequencies_are_counted_in_all_different_blocks(spark):
    rows = spark.range(12_000).select(F.concat(F.lit("n"), "id", F.when(F.col("id") % 3 == 0, " zorg zorg").otherwise(" a")).alias("text"))
    items = decontamination.read_items(spark.createDataFrame([(1, "zorg quib")], "item_id long, text string"))
    weights, _ = decontamination.latent_space(rows.union(rows.where("text like '%zorg'")), items)
    found = dict(zip(items.vocabulary.tolist(), weights.idf))
    zorg, quib = (found[w] for w in items.words[0].tolist())
    assert (zorg, quib) == pytest.approx((math.log(12_002 / 4_001), math.log(12_002)), rel=1e-6)


def test_spelling_a_slice_of_text_takes_little_memory():
    text = prose(random.Random(12), 100_000)
    words = arrays.words(next(arrays.texts(pa.array([text]))))
    tracemalloc.start()
    contexttree.spelling(words)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 40 * len(text)


def test_contexts_are_counted_without_a_place_for_each_byte():
    """Sorting the places takes several times as long as sorting plain numbers, and more memory."""
    text = prose(random.Random(12), 100_000)
    part = next(arrays.texts(pa.array([text])))
    contexttree.units(part)
    tracemalloc.start()
    contexttree.units(part)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 45 * len(text)


def test_units_of_more_short_texts_than_a_slice_takes():
    texts = ["a b", "", "b"] * 30_000
    sizes, known = [], Counter()
    for part in arrays.texts(pa.array(texts)):
        tokens, spelled = contexttree.units(part)
        sizes += np.bincount(spelled.text, minlength=len(part.offsets) - 1).tolist()
        known.update(dict(zip(tokens.keys.tolist(), np.diff(tokens.first).tolist())))
    assert sizes == [5, 1, 3] * 30_000
    assert sorted(known.values()) == [30_000, 60_000, 90_000]


def plain_tree_score(trained, text):
    """Context-tree weighting by recursion over dictionaries, for texts of words with single spaces."""
    def decisions(t):
        data = (t + " \n").encode() if t else b"\n"
        for i, byte in enumerate(data):
            context = tuple(data[i - k] if i >= k else 0 for k in range(1, contexttree.DEPTH + 1))
            for k in range(8):
                yield (k, byte >> (8 - k)), byte >> (7 - k) & 1, context
    counts, children = defaultdict(lambda: [0, 0]), defaultdict(set)
    for t in trained:
        for node, bit, context in decisions(t):
            for d in range(contexttree.DEPTH + 1):
                counts[node, context[:d]][bit] += 1
                if d:
                    children[node, context[: d - 1]].add((node, context[:d]))
    own = {k: math.lgamma(a + 0.5) + math.lgamma(b + 0.5) - math.lgamma(a + b + 1) - math.log(math.pi) for k, (a, b) in counts.items()}
    weighted = {}
    for k in sorted(own, key=lambda k: -len(k[1])):
        weighted[k] = own[k] if len(k[1]) == contexttree.DEPTH else np.logaddexp(own[k], sum(weighted[c] for c in children[k])) - math.log(2)
    def predicted(node, bit, context, d=0):
        a, b = counts.get((node, context[:d]), (0, 0))
        estimate = ((b if bit else a) + 0.5) / (a + b + 1)
        if d == contexttree.DEPTH or (node, context[: d + 1]) not in counts:
            return estimate
        stop = math.exp(own[node, context[:d]] - math.log(2) - weighted[node, context[:d]])
        return stop * estimate + (1 - stop) * predicted(node, bit, context, d + 1)
    return sum(math.log10(predicted(*x)) for x in decisions(text))


def test_scores_are_those_of_a_plain_context_tree(spark):
    rng = random.Random(7)
    rows = [(i, prose(rng, 12), i % 3 > 0) for i in range(12)] + [(12, "", False), (13, "unseen wörds", False)]
    found = contexttree.scores(spark.createDataFrame(rows, "doc_id long, text string, trains boolean")).collect()
    trained = [t for _, t, trains in rows if trains]
    for r in found:
        assert r.score == pytest.approx(plain_tree_score(trained, rows[r.doc_id][1]), abs=1e-5)


def test_classifiers_learn_what_marks_a_label(spark):
    """The marks are made-up words; the second label needs two of them together."""
    rng = random.Random(8)
    rows, labels = [], []
    for i in range(900):
        marks = [w for w in ("zorg", "quib") if rng.random() < 0.5]
        rows.append((i, prose(rng, 15) + " " + " ".join(marks), "en" if i % 2 else "xx"))
        labels.append((i, int("zorg" in marks), int(len(marks) == 2)))
    docs, known = spark.createDataFrame(rows, "doc_id long, text string, lang string"), spark.createDataFrame(labels, "doc_id long, one int, both int")
    for module, label, column in ((quality, "one", 1), (toxicity, "both", 2)):
        found = module.scored(docs.where("doc_id >= 600"), module.train(docs.where("doc_id < 600"), known, label)).collect()
        assert np.mean([(r.score >= 0.5) == labels[r.doc_id][column] for r in found]) > 0.95


def test_labels_that_only_two_terms_together_tell_are_learned(spark):
    """Label 1 marks texts with both of two words or neither; each word alone is as frequent under either label."""
    rng = random.Random(17)
    marks = [(rng.random() < 0.5, rng.random() < 0.5) for _ in range(1600)]
    docs = spark.createDataFrame([(i, f"{prose(rng, 25)} {'zorg' * a} {'quib' * b}") for i, (a, b) in enumerate(marks)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(a == b)) for i, (a, b) in enumerate(marks)], "doc_id long, joint int")
    found = toxicity.scored(docs.where("doc_id >= 1200"), toxicity.train(docs.where("doc_id < 1200"), labels, "joint")).collect()
    assert np.mean([(r.score >= 0.5) == (marks[r.doc_id][0] == marks[r.doc_id][1]) for r in found]) > 0.95


def test_languages_are_told_apart(spark):
    rng = random.Random(10)
    rows = [(i, prose(rng, 20, [w if i % 3 == 0 else w[::-1] if i % 3 == 1 else w.upper()[::2] + "ø" for w in WORDS]), f"l{i % 3}") for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = language.identified(docs.where("doc_id >= 200"), language.train(docs.where("doc_id < 200"))).collect()
    assert np.mean([r.lang_pred == f"l{r.doc_id % 3}" for r in found]) > 0.98


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs the folder of vocabularies")
def test_records_hold_the_tokens_of_whole_texts(spark, docs, scratch_dir):
    from tokenizers import Tokenizer

    records.write_tokens(docs, records.vocabulary_file(), f"{scratch_dir}/tokens")
    tokenizer = Tokenizer.from_file(records.vocabulary_file())
    found = sorted(records.read_tokens(spark, f"{scratch_dir}/tokens").collect(), key=lambda r: r.start)
    expected = sorted((r.doc_id is not None, r.doc_id or 0, tokenizer.encode(r.text or "", add_special_tokens=False).ids + [0]) for r in docs.collect())
    assert sorted((r.doc_id is not None, r.doc_id or 0, r.tokens) for r in found) == expected
    assert [r.doc_id for r in found] == [None, *sorted(r.doc_id for r in found[1:])]
    assert [r.start for r in found] == np.cumsum([0] + [r.n_tokens for r in found])[:-1].tolist()


def test_damaged_records_are_refused():
    data = records.record(7, np.arange(5, dtype=np.uint16))
    assert records.parsed(data)[1].tolist() == [0, 1, 2, 3, 4]
    with pytest.raises(ValueError):
        records.parsed(data[:20] + b"\xff" + data[21:])
