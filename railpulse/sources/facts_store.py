"""The delay facts store: Parquet output, date partitions, CSV, catalog table.

``write_facts`` replaces the whole output, as the batch job does.
``write_facts_by_date`` partitions by departure date and replaces only the
dates present in the new data (dynamic partition overwrite), so a refresh
of a few dates never rewrites the rest of the table.  Readers pass an
explicit schema so that the partition column stays text.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from railpulse.schemas import DATED_FACTS, FACTS
from railpulse.storage import EMPTY_FOLDER, folder_text, rows_with_keys, text_of_folder

ISO_TEXT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def write_facts(facts: DataFrame, path: str) -> None:
    """Replaces everything at ``path`` with ``facts`` as Snappy Parquet."""
    facts.write.mode("overwrite").option("compression", "snappy").parquet(path)


def read_facts(spark: SparkSession, path: str) -> DataFrame:
    """Facts written by ``write_facts``, with their fixed column types."""
    return spark.read.schema(FACTS).parquet(path)


def write_facts_by_date(facts: DataFrame, path: str) -> None:
    """Writes facts partitioned by ``departureDate``, replacing only those dates.

    Rows are rebalanced on the date first, so each date is written by one
    task into few files; adaptive execution splits a date that is too large
    for one task and merges small ones.
    """
    (
        facts.withColumn("departureDate", folder_text(F.col("departureDate")))
        .hint("rebalance", "departureDate")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("compression", "snappy")
        .partitionBy("departureDate")
        .parquet(path)
    )


def empty_dates(spark: SparkSession, path: str, dates: DataFrame) -> None:
    """Replaces the date partitions at ``path`` that ``dates`` lists with nothing.

    A partition overwrite only replaces dates that have rows, so a date whose
    facts all disappeared is overwritten through a static partition insert of
    no rows on a transient external table over ``path``.  Dates come to the
    driver a part at a time.
    """
    if dates.isEmpty():
        return
    name = f"railpulse_facts_{uuid.uuid4().hex[:12]}"
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in DATED_FACTS.fields)
    no_rows = ", ".join(
        f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`"
        for f in DATED_FACTS.fields
        if f.name != "departureDate"
    )
    spark.sql(
        f"CREATE TABLE {name} ({columns}) USING parquet PARTITIONED BY (departureDate) LOCATION '{path}'"
    )
    try:
        for (date,) in dates.toLocalIterator():
            literal = (date or EMPTY_FOLDER).replace("\\", "\\\\").replace("'", "\\'")
            spark.sql(
                f"INSERT OVERWRITE TABLE {name} PARTITION (departureDate = '{literal}') "
                f"SELECT {no_rows} WHERE false"
            )
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def read_facts_by_date(spark: SparkSession, path: str) -> DataFrame:
    """The date-partitioned facts with ``departureDate`` as text (NULL partition kept)."""
    return _dated(spark.read.schema(DATED_FACTS).parquet(path))


def _dated(rows: DataFrame) -> DataFrame:
    return rows.withColumn("departureDate", text_of_folder(F.col("departureDate")))


def stored_dates(spark: SparkSession, path: str, dates: DataFrame) -> DataFrame:
    """Those of ``dates`` (one column) that have stored facts; only their folders are read."""
    keys = dates.toDF("departureDate").select(folder_text(F.col("departureDate")))
    stored = spark.read.schema(DATED_FACTS).parquet(path)
    return _dated(rows_with_keys(stored, "departureDate", keys)).select("departureDate").distinct()


def facts_for_dates(spark: SparkSession, path: str, start: str, end: str) -> DataFrame:
    """Facts whose departure date lies in ``[start, end]`` (``yyyy-MM-dd`` text).

    The range is a predicate on the partition column, so only the matching
    date folders are listed and read.
    """
    folder = F.col("departureDate")
    wanted = (folder >= start) & (folder <= end) & (folder != EMPTY_FOLDER)
    if start == "":
        wanted |= folder == EMPTY_FOLDER
    return _dated(spark.read.schema(DATED_FACTS).parquet(path).where(wanted))


def export_csv(df: DataFrame, path: str) -> None:
    """Writes ``df`` as CSV with a header line in every file.

    NULL is an empty field, timestamps are ISO-8601 text in UTC whatever the
    session's time zone, and fields holding the separator, quotes or line
    breaks are quoted, with quotes inside doubled.  Outer spaces are kept.
    """
    (
        df.write.mode("overwrite")
        .option("header", True)
        .option("timestampFormat", ISO_TEXT)
        .option("timeZone", "UTC")
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


# What a quoted empty field ("") reads as before it is turned back into "".
# An unquoted empty field is NULL, so NULL and the empty string stay apart.
_QUOTED_EMPTY = "\u0000"


def read_csv_export(spark: SparkSession, path: str, schema=DATED_FACTS) -> DataFrame:
    """Reads an export back with ``schema``, keeping NULL and ``""`` distinct."""
    df = (
        spark.read.option("header", True)
        .option("timestampFormat", ISO_TEXT)
        .option("emptyValue", _QUOTED_EMPTY)
        .option("escape", '"')
        .option("multiLine", True)
        .schema(schema)
        .csv(path)
    )
    return df.select(
        *[
            F.when(F.col(f.name) == _QUOTED_EMPTY, F.lit("")).otherwise(F.col(f.name)).alias(f.name)
            if f.dataType == T.StringType()
            else F.col(f.name)
            for f in schema.fields
        ]
    )


def register_facts(
    spark: SparkSession, path: str, name: str = "processed_data", by_date: bool = False
) -> DataFrame:
    """Names the Parquet facts at ``path`` as table ``name`` for SQL.

    Pass ``by_date`` for a store partitioned by departure date; its date
    stays text, an empty one as ``(empty)``, and registering again finds dates
    added since.

    The table is external: registering again replaces the definition only,
    and the files are neither copied nor changed.
    """
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    if by_date:
        columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in DATED_FACTS.fields)
        location = path.replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet PARTITIONED BY (departureDate) LOCATION '{location}'")
        spark.sql(f"MSCK REPAIR TABLE {name}")
    else:
        spark.catalog.createTable(name, path=path, source="parquet")
    return spark.table(name)


def query_facts(spark: SparkSession, sql: str, args: dict | None = None) -> DataFrame:
    """Runs caller-supplied SQL (named ``:param`` markers bound from ``args``)."""
    return spark.sql(sql, args=args) if args else spark.sql(sql)
