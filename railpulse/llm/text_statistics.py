"""Counts over whole texts that quality rules and quality scores are made from."""

from __future__ import annotations

from collections import Counter

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Characters that stand for mark-up or debris when they are frequent.
SYMBOLS = "#*$%&|<>"
# Length of the word windows whose repetition counts.
WINDOW = 8

STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_distinct_words",
    "n_shouted",
)


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a window of ``WINDOW`` words which occurs more than once."""
    windows = list(zip(*(words[i:] for i in range(WINDOW))))
    if len(set(windows)) == len(windows):
        return 0
    times, covered, end = Counter(windows), 0, 0
    for start, window in enumerate(windows):
        if times[window] > 1:
            covered += start + WINDOW - max(end, start)
            end = start + WINDOW
    return covered


def statistics(text: str | None) -> tuple[int, ...]:
    """The counts named in ``STATISTICS``; a null text has none of anything.

    Words are split as bytes, because that splits at the space and the ASCII
    line and tab controls only.  A shouted word is written in capitals.
    """
    text = text or ""
    data = text.encode()
    words = data.split()
    lines = [line for line in data.split(b"\n") if line and not line.isspace()]
    return (
        len(words),
        len(text) - sum(map(text.count, " \t\n\v\f\r")),
        sum(map(text.count, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_words(words),
        len(set(words)),
        sum(map(bytes.isupper, words)),
    )


@F.pandas_udf(T.StructType([T.StructField(name, T.LongType()) for name in STATISTICS]))
def text_statistics(texts: pd.Series) -> pd.DataFrame:
    return pd.DataFrame(list(map(statistics, texts)), columns=list(STATISTICS), dtype="int64")
