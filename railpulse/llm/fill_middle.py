"""Rewrites documents so that a model learns to fill in their middle.

A document is cut into prefix, middle and suffix, and the middle moves to the
end behind markers.  Cuts count characters, but UTF-8 text is addressed by
bytes, so every text gets a small learned index from character number to byte:
straight lines are fitted to the places where characters start, each off by at
most a fixed error, and what remains is kept as one byte a character.  A cut is
predicted by its line and then corrected exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from railpulse.llm.tables import documents

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
# Largest distance between a line and a character's first byte, so that it fits one signed byte.
LARGEST_ERROR = 127
# Bytes of a text whose characters are fitted together; bounds the memory that a long text takes.
BLOCK_BYTES = 1 << 20
EXAMPLES = "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string"


class CharacterIndex:
    """Byte offsets of the characters of a UTF-8 text, found by piecewise-linear prediction."""

    def __init__(self, text: bytes) -> None:
        data, rank = np.frombuffer(text, np.uint8), 0
        self._lines: list[tuple[int, int, float]] = []  # first character, its byte, bytes per character
        self._errors: list[np.ndarray] = []
        for begin in range(0, len(data), BLOCK_BYTES):
            starts = begin + np.flatnonzero((data[begin : begin + BLOCK_BYTES] & 0xC0) != 0x80)
            self._fit(rank, starts)
            rank += len(starts)
        self._fit(rank, np.array([len(data)]))  # the end of the text is a boundary too
        self.first, self.byte, self.slope = map(np.array, zip(*self._lines))
        self.errors = np.concatenate(self._errors)

    def _fit(self, rank: int, starts: np.ndarray) -> None:
        """Covers ``starts`` with lines through their end points, halving the stretches that bend too much."""
        open_stretches = [(0, len(starts))]
        while open_stretches:
            low, high = open_stretches.pop()
            if low == high:
                continue
            stretch = starts[low:high]
            slope = (stretch[-1] - stretch[0]) / max(high - low - 1, 1)
            errors = stretch - stretch[0] - np.rint(slope * np.arange(high - low)).astype(np.int64)
            if np.abs(errors).max() <= LARGEST_ERROR:
                self._lines.append((rank + low, int(stretch[0]), slope))
                self._errors.append(errors.astype(np.int8))
            else:
                middle = (low + high) // 2
                open_stretches += [(middle, high), (low, middle)]

    def bytes_before(self, characters: np.ndarray) -> np.ndarray:
        """Number of bytes that the first ``characters`` characters take, for each value."""
        line = np.searchsorted(self.first, characters, side="right") - 1
        predicted = self.byte[line] + np.rint(self.slope[line] * (characters - self.first[line])).astype(np.int64)
        return predicted + self.errors[characters]


def _rearranged(text: bytes, form: str, prefix_chars: int, middle_chars: int) -> bytes:
    cuts = CharacterIndex(text).bytes_before(np.array([prefix_chars, prefix_chars + middle_chars]))
    prefix, middle, suffix = text[: cuts[0]], text[cuts[0] : cuts[1]], text[cuts[1] :]
    p, s, m = PREFIX.encode(), SUFFIX.encode(), MIDDLE.encode()
    return b"".join([s, suffix, p, prefix, m, middle] if form == "spm" else [p, prefix, s, suffix, m, middle])


def _rearrange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        forms, prefixes, middles = (batch.column(c).to_pylist() for c in ("form", "prefix_chars", "middle_chars"))
        texts = (value.as_buffer().to_pybytes() for value in batch.column("output"))
        outputs = [t if f == "plain" else _rearranged(t, f, p, m) for t, f, p, m in zip(texts, forms, prefixes, middles)]
        place = batch.schema.get_field_index("output")
        yield batch.set_column(place, "output", pa.array(outputs, pa.binary()).cast(pa.string()))


def fill_middle_examples(docs: DataFrame, seed: int = 1, rewritten_percent: int = 90, spm_percent: int = 20) -> DataFrame:
    """One training text for each document of ``docs`` (doc_id, text), most of them with the middle last.

    Returns doc_id, n (characters of the text), form, prefix_chars,
    middle_chars and output.  ``psm`` texts read prefix, suffix, middle, each
    behind its marker, and ``spm`` texts suffix, prefix, middle; ``plain`` ones
    stay as they are and have null lengths.  Which form a document takes and
    where it is cut depends on ``seed`` and its doc_id alone, so equal rows give
    equal results.  Empty and null texts (null counts as empty) and texts that
    hold a marker are plain.  Parts can be empty.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)

    def number(k: int) -> Column:
        return F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("long")

    marked = text.contains(PREFIX) | text.contains(SUFFIX) | text.contains(MIDDLE)
    form = (
        F.when((text == "") | marked | (number(2) % 100 >= rewritten_percent), "plain")
        .when(number(3) % 100 < spm_percent, "spm")
        .otherwise("psm")
    )
    n = F.length(text).cast("long")
    cuts = docs.select(F.col("doc_id").cast("long"), n.alias("n"), form.alias("form"), number(0).alias("a"), number(1).alias("b"), text.alias("output"))
    first, second = F.col("a") % (F.col("n") + 1), F.col("b") % (F.col("n") + 1)
    rewritten = F.col("form") != "plain"
    rows = cuts.select(
        "doc_id",
        "n",
        "form",
        F.when(rewritten, F.least(first, second)).alias("prefix_chars"),
        F.when(rewritten, F.abs(first - second)).alias("middle_chars"),
        "output",
    )
    return rows.mapInArrow(_rearrange, EXAMPLES)


def restored_text(output: Column, form: Column) -> Column:
    """The document that an example was made from."""
    parts = F.split(output, "|".join([PREFIX, SUFFIX, MIDDLE]))
    spm = form == "spm"
    prefix, suffix = F.when(spm, F.get(parts, 2)).otherwise(F.get(parts, 1)), F.when(spm, F.get(parts, 1)).otherwise(F.get(parts, 2))
    return F.when(form == "plain", output).otherwise(F.concat(prefix, F.get(parts, 3), suffix))


def fill_middle_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's form and cuts, with checksums of its training text and of the text restored from that."""
    examples = fill_middle_examples(documents(spark, data_dir))
    restored = restored_text(F.col("output"), F.col("form"))
    return examples.select(
        "doc_id",
        "n",
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2(F.col("output").cast("binary"), 256).alias("output_sha256"),
        F.sha2(restored.cast("binary"), 256).alias("restored_sha256"),
    )
