"""Stream tables written one micro-batch at a time."""

import datetime as dt

from pyspark.sql import types as T

from railpulse.streaming.batches import BATCH, batch_table_schema, read_batch_table, write_batch

ROWS = T.StructType([T.StructField("k", T.StringType()), T.StructField("day", T.DateType())])
TABLE = batch_table_schema(ROWS, "day", T.DateType())


def test_replayed_batches_replace_their_own_rows(spark, scratch):
    d1, d2 = dt.date(2026, 3, 1), dt.date(2026, 3, 2)
    first = spark.createDataFrame([("a", d1), ("b", d2)], ROWS)
    second = spark.createDataFrame([("c", d2)], ROWS)
    write_batch(first, scratch, 0, "day")
    write_batch(first, scratch, 0, "day")
    write_batch(second, scratch, 1, "day")
    rows = sorted((r.k, r.day, r[BATCH]) for r in read_batch_table(spark, scratch, TABLE).collect())
    assert rows == [("a", d1, 0), ("b", d2, 0), ("c", d2, 1)]
    one_day = read_batch_table(spark, scratch, TABLE).where("day = DATE'2026-03-02'")
    assert sorted(r.k for r in one_day.collect()) == ["b", "c"]


def test_empty_batches_read_as_no_rows(spark, scratch):
    write_batch(spark.createDataFrame([], ROWS), scratch, 0, "day")
    assert read_batch_table(spark, scratch, TABLE).collect() == []
