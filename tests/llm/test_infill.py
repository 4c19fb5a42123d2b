import hashlib

import pytest

from tablesmith.llm import infill


def expected(doc_id, text):
    """Form, output and lengths of a document, written down plainly."""
    text, digest = text or "", hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in (0, 8, 16, 24)]
    if not text or "<P>" in text or "<S>" in text or "<M>" in text or h[2] % 100 >= 90:
        return "plain", text, None, None
    a, b = h[0] % (len(text) + 1), h[1] % (len(text) + 1)
    a, b = min(a, b), max(a, b)
    if h[3] % 100 < 20:
        return "spm", f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}", a, b - a
    return "psm", f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}", a, b - a


ROWS = [(i, f"text {i} with é, 日本 and 😀 " * (i % 5)) for i in range(200)]
ROWS += [(None, "no id"), (None, None), (7, "again"), (7, "again"), (300, None), (301, ""), (302, "a <M> mark"), (303, "<P"), (304, "P>S>M><" * 40), (305, "x")]


@pytest.mark.parametrize("piece", [1, 3, 1 << 16])
def test_outputs_and_digests_are_those_of_a_plain_computation(spark, monkeypatch, piece):
    monkeypatch.setattr(infill, "PIECE", piece)
    docs = spark.createDataFrame(ROWS, "doc_id long, text string").withColumns({"form": infill.F.lit(1), "_row": infill.F.lit(2)}).repartition(3)
    pieces = infill.rearranged(docs)
    assert sorted((str(r.doc_id), r.form, r.text) for r in infill.texts(pieces).collect()) == sorted((str(i), *expected(i, t)[:2]) for i, t in ROWS)

    def sha(text):
        return hashlib.sha256(text.encode()).hexdigest()

    wanted = []
    for i, t in ROWS:
        form, output, prefix, middle = expected(i, t)
        wanted.append((i, len(t or ""), form, prefix, middle, sha(output), sha(t or "")))
    assert sorted(map(str, (tuple(r) for r in infill.digests(pieces).collect()))) == sorted(map(str, wanted))


def test_long_text_travels_in_pieces_and_an_empty_table_has_none(spark):
    text = "長い " * 300_000
    rows = infill.rearranged(spark.createDataFrame([(1, text)], "doc_id long, text string"))
    assert max(len(r.text) for r in rows.collect()) <= infill.PIECE + 3
    assert infill.digests(rows).first().restored_sha256 == hashlib.sha256(text.encode()).hexdigest()
    assert infill.digests(infill.rearranged(spark.createDataFrame([], "doc_id long, text string"))).count() == 0


def test_job_restores_every_document(spark, odd):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{odd}/documents.parquet").collect()}
    found = infill.document_infill_job(spark, odd).collect()
    assert len(found) == spark.read.parquet(f"{odd}/documents.parquet").count()
    for r in found:
        form, output, prefix, middle = expected(r.doc_id, texts[r.doc_id])
        assert (r.form, r.prefix_chars, r.middle_chars, r.output_sha256) == (form, prefix, middle, hashlib.sha256(output.encode()).hexdigest())
        assert r.restored_sha256 == hashlib.sha256((texts[r.doc_id] or "").encode()).hexdigest()
