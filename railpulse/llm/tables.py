"""Helpers the corpus operators share: intermediate tables and the word rule."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from railpulse.storage import work_dir

# A word: characters other than the space and U+0009 to U+000D.
WORD = r"[^\x20\x09-\x0D]+"


def stored(rows: DataFrame, name: str, compression: str = "snappy") -> DataFrame:
    """Writes ``rows`` once under the shared checkpoint folder and reads them back.

    Later steps start from the files, so a lost executor repeats only its own
    reads, and the optimizer knows the table's true size when it picks joins.
    The folder stays until the checkpoint folder is cleaned, because the
    caller's lazy result still reads it.
    """
    path = work_dir(rows.sparkSession, name)
    rows.write.parquet(path, compression=compression)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")


def word_count(text: Column) -> Column:
    """Number of words in ``text``; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")
