"""Fill-in-the-middle texts equal plain string slicing and give every document back."""

import hashlib

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from railpulse.llm import fill_middle
from railpulse.llm.fill_middle import CharacterIndex, fill_middle_examples, fill_middle_job, restored_text


def by_slicing(doc_id, text):
    """Form, prefix and middle length and the training text, by the documented rules."""
    text, digest = text or "", hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    a, b, c, d = (int(digest[8 * k : 8 * k + 8], 16) for k in range(4))
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or c % 100 >= 90:
        return "plain", None, None, text
    low, high = sorted((a % (len(text) + 1), b % (len(text) + 1)))
    prefix, middle, suffix = text[:low], text[low:high], text[high:]
    if d % 100 < 20:
        return "spm", low, high - low, f"<S>{suffix}<P>{prefix}<M>{middle}"
    return "psm", low, high - low, f"<P>{prefix}<S>{suffix}<M>{middle}"


@settings(max_examples=200, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["a", "é", "日", "😀"]), st.integers(1, 400)), max_size=12))
def test_index_finds_every_character(runs):
    text = "".join(c * n for c, n in runs)
    places = np.arange(len(text) + 1)
    widths = np.array([len(c.encode()) for c in text], "int64")
    assert CharacterIndex(text.encode()).bytes_before(places).tolist() == [0, *np.cumsum(widths)]


def test_index_of_a_text_longer_than_a_block(monkeypatch):
    monkeypatch.setattr(fill_middle, "BLOCK_BYTES", 1000)
    text = "aé日" * 3000 + "😀" * 2000
    index = CharacterIndex(text.encode())
    assert all(index.bytes_before(np.array([k]))[0] == len(text[:k].encode()) for k in range(0, len(text) + 1, 97))
    assert index.errors.dtype == np.int8 and len(index.first) < 60


def test_examples_equal_slicing(spark):
    texts = [None, "", "a", "é日😀", "a <P> b", "<M", "<" * 50, "<P<S<M" * 9, "x\n" * 40, "日本語 and ß " * 30_000]
    rows = [(i * len(texts) + k, text, "taken") for i in range(12) for k, text in enumerate(texts)]
    rows += [rows[3], (None, "no id", "taken")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, output string")
    found = fill_middle_examples(docs).withColumn("restored", restored_text(fill_middle.F.col("output"), fill_middle.F.col("form")))
    got = sorted(((-1 if r[0] is None else r[0]), *r[1:]) for r in map(tuple, found.collect()))
    wanted = []
    for doc_id, text, _ in rows:
        form, prefix, middle, output = by_slicing(doc_id, text)
        wanted.append((-1 if doc_id is None else doc_id, len(text or ""), form, prefix, middle, output, text or ""))
    assert got == sorted(wanted)
    assert {r[2] for r in got} == {"plain", "psm", "spm"}
    assert fill_middle_examples(docs.limit(0)).collect() == []


def test_job_restores_every_document(spark, data_root):
    data_dir = f"{data_root}/odd"
    docs = dict(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text").collect())
    rows = fill_middle_job(spark, data_dir).collect()
    assert len(rows) == len(docs)
    for r in rows:
        form, prefix, middle, output = by_slicing(r["doc_id"], docs[r["doc_id"]])
        assert tuple(r)[1:5] == (len(docs[r["doc_id"]] or ""), form, prefix, middle)
        assert r["output_sha256"] == hashlib.sha256(output.encode()).hexdigest()
        assert r["restored_sha256"] == hashlib.sha256((docs[r["doc_id"]] or "").encode()).hexdigest()
