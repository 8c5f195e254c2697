"""Tables that a stream fills one micro-batch at a time.

Rows land under ``<date column>=<date>/batch_id=<n>/``.  The date comes
first, so a reader interested in a few days lists and reads only those
folders however long the stream has run, and no directory grows without
bound.  Each micro-batch replaces exactly the (date, batch) folders it
produces (dynamic partition overwrite), so a batch replayed after a failure
leaves the same rows, never twice as many.  Readers pass a schema, so an
empty table (or one with only empty batches) reads as no rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BATCH = "batch_id"


def write_batch(rows: DataFrame, path: str, batch_id: int, date_column: str) -> None:
    """Writes one micro-batch's rows, replacing whatever that batch wrote before."""
    (
        rows.withColumn(BATCH, F.lit(batch_id).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(date_column, BATCH)
        .parquet(path)
    )


def batch_table_schema(schema: T.StructType, date_column: str, date_type: T.DataType) -> T.StructType:
    """``schema`` plus the two partition columns of a batch table."""
    fields = [f for f in schema.fields if f.name != date_column]
    return T.StructType(fields + [T.StructField(date_column, date_type), T.StructField(BATCH, T.LongType())])


def read_batch_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """All rows of a batch table, partition columns included (filter them to prune)."""
    return spark.read.schema(schema).parquet(path)
