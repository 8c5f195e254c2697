"""Encodes texts by byte pairs with one last token for every prefix, and decodes them.

Byte-pair encoding applies its merges in a fixed order, which takes long on long
words.  Here a word is read once from left to right.  An automaton over the
vocabulary reports which tokens end at each byte, and exactly one of them ends
the encoding of the text up to there: the one that can stand behind the last
token of the prefix before it.  Two tokens can stand side by side when no merge
would have joined bytes across their border.  The ids of the whole word follow
from the last tokens, backwards.

Works with tokenizer files of byte-level BPE models without a normalizer.
"""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import pre_tokenizers

from railpulse.llm.tables import documents
from railpulse.llm.tokens import tokenizer_file

# Words and token pairs that a Python worker remembers.  Frequent ones come early, so full memories stay as they are.
REMEMBERED_WORDS, REMEMBERED_PAIRS = 1 << 18, 1 << 18
# Longer words are encoded anew each time.
LONGEST_REMEMBERED = 100
# How byte-level tokenizers cut a text into words before they merge bytes.
WORDS = regex.compile(r" ?\p{L}+|'(?:[stmd]|re|ve|ll)| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# Characters that are letters, or are none, in every version of Unicode; the tokenizer itself cuts texts with others.
SETTLED = re.compile("[\0-\u0557\u0590-\u088e\u0d00-\u208e\u20a0-\ua7cd\uac00-\uffff\U0001f000-\U0002a6df]*")
NEVER = 1 << 62


def byte_characters() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for.

    Printable Latin-1 characters stand for themselves, and the other bytes, in
    order, for the characters from U+0100 on.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def tokenizer_settings(path: str) -> dict:
    with open(path, encoding="utf-8") as file:
        return json.load(file)


@lru_cache(maxsize=2)
def token_bytes(path: str) -> list[bytes]:
    """The bytes of every token id; a special token stands for its own string."""
    settings, byte_of = tokenizer_settings(path), byte_characters()
    special = {token["id"]: token["content"].encode() for token in settings["added_tokens"]}
    plain = {number: token for token, number in settings["model"]["vocab"].items() if number not in special}
    found = special | {number: bytes(map(byte_of.__getitem__, token)) for number, token in plain.items()}
    return [found.get(number, b"") for number in range(max(found) + 1)]


def decoded(ids: list[int], path: str) -> str:
    """The text of ``ids``, special tokens included; bytes that form no character become U+FFFD."""
    return b"".join(map(token_bytes(path).__getitem__, ids)).decode("utf-8", "replace")


class BytePairs:
    """The encoding of the tokenizer file at ``path``."""

    def __init__(self, path: str) -> None:
        settings = tokenizer_settings(path)
        model, splitter = settings["model"], settings["pre_tokenizer"]
        if model["type"] != "BPE" or splitter["type"] != "ByteLevel" or settings["normalizer"]:
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        if splitter["add_prefix_space"] or not splitter["use_regex"]:
            raise ValueError(f"{path} cuts words in another way")
        self.split = pre_tokenizers.ByteLevel(add_prefix_space=False).pre_tokenize_str
        vocab = model["vocab"]
        self.special = {token["content"]: token["id"] for token in settings["added_tokens"]}
        self.special_pattern = re.compile("(" + "|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) + ")")
        bytes_of = token_bytes(path)
        self.length_of = list(map(len, bytes_of))
        self.type_code = "H" if len(bytes_of) < 1 << 16 else "I"

        self.merges: dict[tuple[int, int], tuple[int, int]] = {}  # pair: rank and the token it makes
        self.parts: dict[int, tuple[int, int, int]] = {}  # token: rank and its two parts
        for rank, merge in enumerate(model["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            pair, made = (vocab[left], vocab[right]), vocab[left + right]
            self.merges[pair] = rank, made
            self.parts.setdefault(made, (rank, *pair))
        self.edges: dict[tuple[int, int], list[tuple[int, int]]] = {}
        self.tokens = ahocorasick.Automaton()
        for token, number in vocab.items():
            if token in self.special:
                continue
            if number not in self.parts or self._first_joint(*self.parts[number][1:]) == self.parts[number][0]:
                self.tokens.add_word(bytes_of[number].decode("latin-1"), (number, len(bytes_of[number])))
        self.tokens.make_automaton()
        self.side_by_side: dict[int, bool] = {}  # by both tokens in one number
        self.words: dict[str, bytes] = {}

    def _edge(self, token: int, side: int) -> list[tuple[int, int]]:
        """Tokens that stand at one side of ``token`` while it is built, first to last, each with the rank that ends it."""
        edge = self.edges.get((token, side))
        if edge is None:
            parts = self.parts.get(token)
            inner = self._edge(parts[side], side) if parts else []
            edge = self.edges[token, side] = [*inner[:-1], (parts[side], parts[0]), (token, NEVER)] if parts else [(token, NEVER)]
        return edge

    def _first_joint(self, left: int, right: int) -> int:
        """Rank of the first merge across the border of two tokens while both are built, NEVER if there is none."""
        lefts, rights = iter(self._edge(left, 2)), iter(self._edge(right, 1))
        (a, a_until), (b, b_until) = next(lefts), next(rights)
        while True:
            rank = self.merges.get((a, b), (NEVER,))[0]
            # Of equal merges that overlap, the leftmost comes first.
            if rank < a_until and rank <= b_until:
                return rank
            if a_until == b_until == NEVER:
                return NEVER
            if a_until <= b_until:
                a, a_until = next(lefts)
            else:
                b, b_until = next(rights)

    def _word(self, word: str) -> bytes:
        text = word.encode().decode("latin-1")  # one character per byte
        last, fitting, length_of = [-1] * len(text), self.side_by_side, self.length_of
        for end, (token, length) in self.tokens.iter(text):
            if last[end] >= 0:
                continue
            if length == end + 1:
                last[end] = token
            elif (before := last[end - length]) >= 0:
                pair = before << 32 | token
                fits = fitting.get(pair)
                if fits is None:
                    fits = self._first_joint(before, token) == NEVER
                    if len(fitting) < REMEMBERED_PAIRS:
                        fitting[pair] = fits
                if fits:
                    last[end] = token
        ids, end = array(self.type_code), len(text) - 1
        while end >= 0:
            ids.append(last[end])
            end -= length_of[last[end]]
        ids.reverse()
        found = ids.tobytes()
        if len(word) <= LONGEST_REMEMBERED and len(self.words) < REMEMBERED_WORDS:
            self.words[word] = found
        return found

    def encode(self, text: str) -> bytes:
        """Ids of ``text`` as native unsigned integers of 16 bits, or 32 for large vocabularies."""
        done = []
        for part in self.special_pattern.split(text) if self.special else [text]:
            if part in self.special:
                done.append(array(self.type_code, [self.special[part]]).tobytes())
            elif part:
                settled = SETTLED.fullmatch(part)
                words = WORDS.findall(part) if settled else [part[low:high] for _, (low, high) in self.split(part)]
                known, encoded = self.words.get, self._word
                done += [known(w) or encoded(w) for w in words]
        return b"".join(done)


@lru_cache(maxsize=2)
def byte_pairs(path: str) -> BytePairs:
    """One encoding per file and Python worker, kept between tasks."""
    return BytePairs(path)


def encoded_documents(docs: DataFrame, tokenizer_path: str, decode: bool = False) -> DataFrame:
    """The token ids of every document of ``docs`` (doc_id, text), as doc_id and ids.

    A special token's string in a text gives its id.  Null and empty texts have
    no ids; rows that share a doc_id are encoded one by one.  With ``decode``
    the column decoded has the text that the ids stand for, from the same Python
    worker (``decoded_text`` takes another one).
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = byte_pairs(tokenizer_path)
        for batch in batches:
            for low in range(0, len(batch), 500):
                part = batch.slice(low, 500)
                found = [np.frombuffer(encoding.encode(text or ""), encoding.type_code) for text in part.column("text").to_pylist()]
                ends = np.cumsum([0, *map(len, found)], dtype="int32")
                ids = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(found).astype("int32")))
                columns = {"doc_id": part.column("doc_id"), "ids": ids}
                if decode:
                    columns["decoded"] = pa.array([decoded(x.tolist(), tokenizer_path) for x in found], pa.string())
                yield pa.RecordBatch.from_pydict(columns)

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(encode, "doc_id long, ids array<int>" + (", decoded string" if decode else ""))


def decoded_text(ids: str | Column, tokenizer_path: str) -> Column:
    """The text that a column of token ids stands for; null ids give null."""

    @F.arrow_udf("string")
    def decode(values: pa.Array) -> pa.Array:
        return pa.array([None if v.values is None else decoded(v.values.to_pylist(), tokenizer_path) for v in values], pa.string())

    return decode(ids)


def byte_pairs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and checksum of every document's token ids, and a checksum of the text decoded from them."""
    path = tokenizer_file("byte_bpe_50k.json")
    encoded = encoded_documents(documents(spark, data_dir), path, decode=True)
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
