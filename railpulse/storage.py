"""Where jobs read their tables and where they keep intermediate results.

Intermediate tables (checkpoints, staged outputs, stream state) live under
the shared folder that the cluster names in ``spark.checkpoint.dir``, never
on a machine-local temporary folder.  Only a local-mode session without that
setting gets a private folder made here, so tests and laptops still work.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` under ``data_dir`` (one Parquet dataset each)."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Read table ``name``; with ``schema`` the columns are read with those types."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def rows_with_keys(rows: DataFrame, column: str, keys: DataFrame) -> DataFrame:
    """Rows whose text ``column`` equals a value in the only column of ``keys``; NULL equals nothing.

    Works for any number of keys.  The comparison with the empty text keeps
    every key; it marks the key side as filtered, which is what lets Spark
    skip the other folders when ``rows`` is partitioned by ``column``.
    """
    keys = keys.toDF("_key").where(F.col("_key") >= "").distinct()
    return rows.join(keys, rows[column] == keys["_key"], "left_semi")


def create_table(spark: SparkSession, schema: T.StructType, path: str, *folders: str) -> None:
    """Makes an empty Parquet table at ``path``, partitioned by ``folders``; a table that is there stays as it is."""
    spark.createDataFrame([], schema).write.mode("append").partitionBy(*folders).parquet(path)


# The folder of rows whose partition text is empty; Spark itself would put them with the NULL ones.
EMPTY_FOLDER = "(empty)"


def folder_text(text: Column) -> Column:
    """The partition value under which rows with this ``text`` are stored."""
    return F.when(text == "", EMPTY_FOLDER).otherwise(text)


def text_of_folder(folder: Column) -> Column:
    """The text that ``folder_text`` turned into a partition value."""
    return F.when(folder == EMPTY_FOLDER, "").otherwise(folder)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set up for local use if unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="railpulse-checkpoints-"))
    return sc.getCheckpointDir()


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one job run under the shared checkpoint folder."""
    return f"{checkpoint_root(spark).rstrip('/')}/railpulse/{name}-{uuid.uuid4().hex[:12]}"
