"""Turns texts into token ids with a public tokenizer file.

Byte-pair tokenizers split a text before every single space that stands
between two other characters, so each word's ids can be remembered and joined.
They also split between letters and the punctuation behind them, so a word is
encoded once however it is punctuated, and many words are encoded as one text.
Ids come out as little-endian bytes of the narrowest width that holds the
vocabulary.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import pairwise
from string import punctuation

import numpy as np

# Words remembered per Python worker.  Frequent ones come early, so a full memory keeps what it has.
REMEMBERED_WORDS = 300_000
# Texts encoded together, and words encoded as one text.
TEXTS_AT_ONCE, WORDS_AT_ONCE = 500, 500
LINE_BREAKS = re.compile(r"\n+")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class TextEncoder:
    """Encodes texts as the tokenizer file at ``path`` does, without special tokens."""

    def __init__(self, path: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.type_code = "H" if self.tokenizer.get_vocab_size() <= 1 << 16 else "I"
        self.dtype = "<u2" if self.type_code == "H" else "<u4"
        self.line_break, lines, start, end = self._encoded(["\n", "a.\nb", "a.", "b"])
        self.cuts_lines = lines == start + self.line_break + end
        # Ids by what stands in the text after a space, or from a line break on; and those of letters that start a line.
        self.words: dict[str, bytes] = {}
        self.starts: dict[str, bytes] = {}

    def _encoded(self, texts: list[str]) -> list[bytes]:
        return [array(self.type_code, e.ids).tobytes() for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _spaced_lines(self, text: str) -> str:
        """``text`` with a space before its line breaks, if the tokenizer cuts there."""
        if not self.cuts_lines:
            return text
        return LINE_BREAKS.sub(r" \g<0>", text) if "\n\n" in text else text.replace("\n", " \n")

    def _learn_letters(self, known: dict[str, bytes], words: Iterable[str], gap: str) -> None:
        """Encodes words of letters behind ``gap``; those that the tokenizer cuts up may be left out, with some others."""
        new = [w for w in words if w not in known]
        groups = [new[i : i + WORDS_AT_ONCE] for i in range(0, len(new), WORDS_AT_ONCE)]
        texts = [gap + gap.join(group) for group in groups]
        # A line break has ids of its own or none; a space belongs to the word behind it.
        own = int(gap == "\n" and bool(self.line_break))
        for group, found in zip(groups, self.tokenizer.encode_batch(texts, add_special_tokens=False)):
            ids = np.array(found.ids, self.dtype)
            # Every word has one part of the text or more, so with as many parts as words each has its own.
            edges = [*np.flatnonzero(np.diff(found.word_ids, prepend=-1)).tolist(), len(ids)]
            if len(edges) - 1 == len(group) * (1 + own):
                size, data = ids.itemsize, ids.tobytes()
                known.update(zip(group, [data[low * size : high * size] for low, high in list(pairwise(edges))[own :: 1 + own]]))

    def _learn(self, words: set[str]) -> None:
        known, starts, line_break = self.words, self.starts, self.line_break
        bare = {word: word.rstrip(punctuation) for word in words.difference(known)}
        self._learn_letters(known, {b for b in bare.values() if b.isalpha()}, " ")
        self._learn_letters(starts, {b[1:] for b in bare.values() if b[:1] == "\n" and b[1:].isalpha()}, "\n")
        tails = list({word[len(b) :] for word, b in bare.items()})
        ids_of = dict(zip(tails, self._encoded(tails)))
        # Some letters become others with marks, which the tokenizer does not part from punctuation.
        ends = [c for c in {b[-1:] for b in bare.values()} if c.isalpha()]
        whole, alone, (dot,) = self._encoded([c + "." for c in ends]), self._encoded(ends), self._encoded(["."])
        parted = {c for c, w, a in zip(ends, whole, alone) if w == a + dot}
        others = []
        for word, b in bare.items():
            ids = known.get(b) if b[:1] != "\n" else line_break + starts[b[1:]] if b[1:] in starts else None
            if ids is not None and (b == word or b[-1] in parted):
                known[word] = ids + ids_of[word[len(b) :]]
            # White space beside other white space belongs to a longer token: such words are never remembered.
            elif (text := word.lstrip("\n")) and not text[0].isspace() and not text[-1].isspace():
                others.append(word)
        known.update(zip(others, self._encoded([w if w[0] == "\n" else " " + w for w in others])))

    def encode(self, texts: list[str | None]) -> Iterator[bytes]:
        """The ids of each text as bytes; a null text is empty."""
        before = len(self.line_break)
        for i in range(0, len(texts), TEXTS_AT_ONCE):
            block = [text or "" for text in texts[i : i + TEXTS_AT_ONCE]]
            # A text is encoded as a line behind a line break, whose ids are left out.
            parts = [("\n" + self._spaced_lines(text)).split(" ") for text in block]
            self._learn(set().union(*parts))
            for text, words in zip(block, parts):
                try:
                    yield b"".join(map(self.words.__getitem__, words))[before:]
                except KeyError:
                    yield self._encoded([text])[0]
            for known in (self.words, self.starts):
                for _ in range(len(known) - REMEMBERED_WORDS):
                    known.popitem()


@lru_cache(maxsize=2)
def text_encoder(path: str) -> TextEncoder:
    """One encoder per file and Python worker, kept between tasks."""
    return TextEncoder(path)
