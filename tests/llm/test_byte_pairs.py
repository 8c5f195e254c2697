"""Token ids equal those of the tokenizers library, whatever the text."""

import hashlib
import json

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from railpulse.llm.byte_pairs import BytePairs, byte_pairs_job, decoded, decoded_text, encoded_documents
from railpulse.llm.tokens import tokenizer_file

PATH = tokenizer_file("byte_bpe_50k.json")
OWN, LIBRARY = BytePairs(PATH), Tokenizer.from_file(PATH)
FRAGMENTS = ["a", " ", "\n", "'s", "'ll", "é", "日本", "😀", "<|endoftext|>", "<|endof", "12", "\x1c", "\xa0", "aaaa", "the ", "==", "\r\n", "̈", "՘", "\0"]


def expected(text):
    return LIBRARY.encode(text, add_special_tokens=False).ids


def ids_of(text):
    return np.frombuffer(OWN.encode(text), OWN.type_code).tolist()


@settings(max_examples=1000, deadline=None)
@given(st.one_of(st.text(max_size=60), st.lists(st.sampled_from(FRAGMENTS), max_size=20).map("".join)))
def test_ids_and_text_equal_the_library(text):
    ids = ids_of(text)
    assert ids == expected(text)
    assert decoded(ids, PATH) == LIBRARY.decode(ids, skip_special_tokens=False) == text


@pytest.mark.parametrize("text", ["a" * 100_001, "ab" * 50_000, "\n" * 3000 + "x", " " * 1001, "!?" * 40_000])
def test_long_words_take_one_pass(text):
    assert ids_of(text) == expected(text)


def test_ids_that_cut_a_character_decode_like_the_library():
    for ids in ([47249], [47249, 64], [10263, 246], [220, 47249, 50256]):
        assert decoded(ids, PATH) == LIBRARY.decode(ids, skip_special_tokens=False)


def test_other_tokenizers_are_refused():
    with pytest.raises(ValueError):
        BytePairs(tokenizer_file("word_bpe_49k.json"))


def test_documents_with_nulls_repeats_and_other_columns(spark):
    rows = [(1, "the cat", "x"), (1, "the cat", "x"), (2, None, "y"), (3, "", None), (None, "x" * 300_000, "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    found = encoded_documents(docs, PATH)
    got = sorted((r["doc_id"] or 0, r["ids"], r["back"]) for r in found.withColumn("back", decoded_text("ids", PATH)).collect())
    assert got == sorted((d or 0, expected(t or ""), t or "") for d, t, _ in rows)
    assert encoded_documents(docs.limit(0), PATH).collect() == []
    unknown = spark.createDataFrame([(None,)], "ids array<int>").select(decoded_text("ids", PATH))
    assert unknown.first()[0] is None


def test_job_describes_every_document(spark, data_root):
    data_dir = f"{data_root}/odd"
    got = {r["doc_id"]: tuple(r)[1:] for r in byte_pairs_job(spark, data_dir).collect()}
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text").collect()
    assert len(got) == len({d for d, _ in docs})
    for doc_id, text in docs:
        ids = json.dumps(expected(text or ""), separators=(",", ":"))[1:-1]
        assert got[doc_id] == (
            len(expected(text or "")), hashlib.sha256(ids.encode()).hexdigest(), hashlib.sha256((text or "").encode()).hexdigest()
        )
