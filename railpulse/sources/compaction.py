"""Keeps the raw store readable: few large files per capture date, and every poll landed once.

Polls land in a small file each.  ``compact_raw_store`` merges the files of each
capture date into few, in the same folder.  The polls' own files are gone then,
so their ids go into a ledger that landing consults.

Replacing a date's files takes several steps, and a crash between them must
lose or double nothing.  So the merged lines are stored first, in full and out of
readers' sight, and a journal notes that they are ready.  From there on
every step can be repeated; the next landing or compaction finishes what the
journal has left open.  Run it when no other job writes to the store.

All this lies in the folder ``_compaction`` of the store, which readers skip.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from railpulse.functions.clock import date_folders
from railpulse.functions.payloads import json_elements, with_fields
from railpulse.sources.named_files import open_folder
from railpulse.sources.raw_positions import captured_by_name, folder_parts
from railpulse.storage import checkpoint_root

DATE = ["year", "month", "day"]
JOURNAL = "run string, step string"
LEDGER = T.StructType([T.StructField("snapshot_id", T.LongType()), *[T.StructField(part, T.StringType()) for part in DATE]])

# Dates with more files than this are merged if the files are smaller than this on average.
FEW_FILES, LARGE_FILE = 4, 32 << 20


def _state(path: str, name: str) -> str:
    return f"{path.rstrip('/')}/_compaction/{name}"


def _read(spark: SparkSession, schema: T.StructType | str, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None where there is none."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def not_compacted(polls: DataFrame, path: str) -> DataFrame:
    """Polls that no merged file of the store at ``path`` holds; first finishes an interrupted compaction."""
    spark = polls.sparkSession
    finish_compaction(spark, path)
    ledger = _read(spark, LEDGER, _state(path, "ledger"))
    if ledger is None:
        return polls
    dated = polls.withColumns(dict(zip(DATE, date_folders(F.col("captured_at")))))
    return dated.join(ledger, ["snapshot_id", *DATE], "left_anti").select(*polls.columns)


def _whole_line(element: Column, captured_at: Column) -> Column:
    """One landed object that names its own capture time; a broken line is kept as text under ``payload``."""
    return F.when(F.get_json_object(element, "$.captured_at").isNotNull(), element).otherwise(
        with_fields(element, F.struct(captured_at.alias("captured_at")))
    )


def _merged_lines(spark: SparkSession, path: str, dates: DataFrame) -> DataFrame:
    """All lines of ``dates`` with their folders; lines whose capture time was in the file name get it as a field."""
    lines = spark.read.text(path).select("value", captured_by_name().alias("named"), *folder_parts())
    due = lines.join(dates, DATE, "left_semi").where(F.trim("value") != "")
    elements = due.select(F.explode(F.coalesce(json_elements(F.col("value")), F.array("value"))).alias("element"), "named", *DATE)
    return elements.select(_whole_line(F.col("element"), F.col("named")).alias("value"), *DATE)


def _crowded_dates(spark: SparkSession, path: str) -> DataFrame:
    """Capture dates with many small files, from a listing alone."""
    files = spark.read.format("binaryFile").load(path).select("length", *folder_parts())
    sizes = files.groupBy(*DATE).agg(F.count(F.lit(1)).alias("files"), F.avg("length").alias("mean"))
    return sizes.where((F.col("files") > FEW_FILES) & (F.col("mean") < LARGE_FILE)).select(*DATE)


def _note(spark: SparkSession, path: str, run: str, step: str) -> None:
    spark.createDataFrame([(run, step)], JOURNAL).coalesce(1).write.mode("append").parquet(_state(path, "journal"))


def _replace(spark: SparkSession, path: str, run: str) -> None:
    """Puts the stored lines of ``run`` in place of the files they were merged from, and their polls in the ledger."""
    merged = spark.read.text(_state(path, run)).select("value", *folder_parts())
    ids = merged.select(F.get_json_object("value", "$.snapshot_id").try_cast("long").alias("snapshot_id"), *DATE)

    def replace(rows: DataFrame):
        return rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*DATE)

    replace(ids.where(F.col("snapshot_id").isNotNull()).distinct()).parquet(_state(path, "ledger"))
    replace(merged.hint("rebalance", *DATE)).text(path)
    _note(spark, path, run, "done")


def finish_compaction(spark: SparkSession, path: str) -> None:
    """Finishes a compaction of the store at ``path`` that was interrupted after its lines were stored."""
    journal = _read(spark, JOURNAL, _state(path, "journal"))
    if journal is not None:
        for (run,) in journal.groupBy("run").agg(F.count(F.lit(1)).alias("steps")).where("steps = 1").select("run").collect():
            _replace(spark, path, run)


def compact_raw_store(spark: SparkSession, path: str) -> bool:
    """Merges the small files of every capture date under ``path`` into few; returns whether there were any.

    Every line keeps all its fields, and the store reads the same before and after.
    """
    checkpoint_root(spark)
    finish_compaction(spark, path)
    run = f"lines-{uuid.uuid4().hex[:12]}"
    dates = _crowded_dates(spark, path).checkpoint()
    if dates.isEmpty():
        return False
    _merged_lines(spark, path, dates).hint("rebalance", *DATE).write.partitionBy(*DATE).text(_state(path, run))
    _note(spark, path, run, "stored")
    _replace(spark, path, run)
    system, folder = open_folder(_state(path, run))
    system.delete_dir(folder)
    return True
