"""The stored timetable archive: one latest timetable per run.

The archive is Parquet partitioned by departure date.  Merging a batch of
new fetches rewrites only the dates the batch touches (and the folder of
fetches without a date): the archived rows of those dates and the batch are
reduced to the latest fetch per run, the result is checkpointed (so the write no longer reads the folder it
replaces), and the dates are swapped in with dynamic partition overwrite.
Merging the same batch twice changes nothing, because the newer fetch wins
and tied fetches are copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railpulse.operators.timetables import latest_archive
from railpulse.schemas import TIMETABLES
from railpulse.storage import checkpoint_root, folder_text, rows_with_keys, text_of_folder


def _write(latest: DataFrame, path: str, **options: str) -> None:
    """Writes one row per run into the folder of its date; ``options`` go to the writer."""
    (
        latest.withColumn("departureDate", folder_text(F.col("departureDate")))
        .hint("rebalance", "departureDate")
        .write.mode("overwrite")
        .options(**options)
        .partitionBy("departureDate")
        .parquet(path)
    )


def write_archive(timetables: DataFrame, path: str) -> None:
    """Creates (or replaces) the archive from a table of fetches."""
    _write(latest_archive(timetables), path)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """The archive in the columns of the timetables table (date kept as text)."""
    return _dated(_folders(spark, path))


def _folders(spark: SparkSession, path: str) -> DataFrame:
    """The archive with its dates as the folders name them, for picking folders."""
    return spark.read.schema(TIMETABLES).parquet(path).select(*TIMETABLES.fieldNames())


def _dated(rows: DataFrame) -> DataFrame:
    return rows.withColumn("departureDate", text_of_folder(F.col("departureDate")))


def archived_dates(spark: SparkSession, path: str, dates: DataFrame) -> DataFrame:
    """The archived timetables of the departure dates in the only column of ``dates``, from their folders alone."""
    keys = dates.toDF("departureDate").select(folder_text(F.col("departureDate")))
    return _dated(rows_with_keys(_folders(spark, path), "departureDate", keys))


def merged_dates(spark: SparkSession, path: str, batch: DataFrame) -> DataFrame:
    """All timetables of the dates that ``batch`` touches, archived and new; newer fetches win per run.

    The result is checkpointed and nothing is written yet (see ``replace_dates``).
    """
    checkpoint_root(spark)
    batch = batch.select(*TIMETABLES.fieldNames())
    undated = _folders(spark, path).where(F.col("departureDate").isNull())
    affected = archived_dates(spark, path, batch.select("departureDate")).unionByName(undated)
    return latest_archive(affected.unionByName(batch)).checkpoint()


def replace_dates(merged: DataFrame, path: str) -> None:
    """Stores ``merged_dates`` in place of what the archive has for those dates."""
    _write(merged, path, partitionOverwriteMode="dynamic")


def merge_into_archive(spark: SparkSession, path: str, batch: DataFrame) -> None:
    """Upserts ``batch`` into the archive at ``path``; newer fetches win per run."""
    replace_dates(merged_dates(spark, path, batch), path)
