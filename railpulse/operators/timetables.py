"""Stored timetables and the raw lookup log.

A run may be fetched several times; later fetches carry more actual times,
so every consumer uses the latest fetch of a run.  "Latest per run" is an
aggregation keyed by the run with ``max_by``, which Spark combines on the map
side, instead of a window that would sort every fetch of a run in one task.
The key is grouped as BIGINT so that the result is already partitioned the
way the join with position runs (BIGINT train numbers) needs it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railpulse.functions.payloads import array_length, is_nonempty_array, json_elements, strict_text
from railpulse.schemas import RUN_KEYS, STOP, TIMETABLE_PAYLOAD

RUN_TRAIN = "_run_train"
RUN_DATE = "_run_date"


def run_key_columns() -> list[Column]:
    """Grouping columns of a run as positions carry it (BIGINT number, text date)."""
    return [F.col("trainNumber").cast("long").alias(RUN_TRAIN), F.col("departureDate").alias(RUN_DATE)]


def latest_per_run(df: DataFrame, order_by: str | Column = "fetched_at") -> DataFrame:
    """One row per run: the row with the largest ``order_by``, columns unchanged.

    Rows tied on ``order_by`` are copies, so any of them may be returned.
    The output keeps the BIGINT run key columns for joining with positions.
    """
    cols = df.columns
    return (
        df.groupBy(*run_key_columns())
        .agg(F.max_by(F.struct(*cols), order_by).alias("_row"))
        .select(RUN_TRAIN, RUN_DATE, "_row.*")
    )


def latest_value_per_run(timetables: DataFrame, value: Column, name: str) -> DataFrame:
    """One row per run with ``value`` of its latest fetch as ``name``; ``value`` is found before the shuffle."""
    return (
        timetables.select(*run_key_columns(), "fetched_at", value.alias(name))
        .groupBy(RUN_TRAIN, RUN_DATE)
        .agg(F.max_by(name, "fetched_at").alias(name))
    )


def sighted(df: DataFrame, runs: DataFrame) -> DataFrame:
    """Rows of a run-keyed result whose run appears in ``runs``."""
    cond = (df[RUN_TRAIN] == runs["trainNumber"]) & (df[RUN_DATE] == runs["departureDate"])
    return df.join(runs, cond, "left_semi")


def run_timetables(runs: DataFrame, timetables: DataFrame) -> DataFrame:
    """The latest stored timetable of each sighted run, all columns unchanged."""
    return sighted(latest_per_run(timetables), runs).drop(RUN_TRAIN, RUN_DATE)


def latest_archive(timetables: DataFrame) -> DataFrame:
    """One latest timetable per run over a whole table, columns unchanged."""
    return latest_per_run(timetables).drop(RUN_TRAIN, RUN_DATE)


# ---------------------------------------------------------------- lookup log


def is_success(status: Column, body: Column) -> Column:
    """A lookup succeeded: status 200 and a non-empty JSON array body."""
    return F.coalesce(status == 200, F.lit(False)) & is_nonempty_array(body)


def lookup_outcome(status: Column, body: Column) -> Column:
    """Outcome class of one lookup request.

    ``ok`` (usable array), ``empty`` (``[]``), ``malformed`` (any other 200
    body, NULL included), ``http_<status>`` for other statuses and ``failed``
    when the request got no status at all.
    """
    length = array_length(body)
    return (
        F.when(status.isNull(), F.lit("failed"))
        .when(status != 200, F.concat(F.lit("http_"), status.cast("string")))
        .when(length > 0, F.lit("ok"))
        .when(length == 0, F.lit("empty"))
        .otherwise(F.lit("malformed"))
    )


FIRST = "_first"


def successful(lookups: DataFrame) -> DataFrame:
    """The successful lookups with the JSON text of their first timetable as ``_first``.

    The array is taken apart once, which also shows whether it has an element;
    a filter on the body would parse it again.
    """
    first = F.posexplode_outer(F.slice(json_elements(F.col("body")), 1, 1)).alias("_place", FIRST)
    return lookups.where(F.col("status") == 200).select("*", first).where(F.col("_place").isNotNull()).drop("_place")


def successful_timetables(lookups: DataFrame) -> DataFrame:
    """The successful lookups with their first timetable as ``payload``, wrongly typed fields NULL.

    The timetable is parsed in a step of its own: Spark would parse it again
    for every field that is taken from it in the same expression.
    """
    payload = F.col("_parsed")

    def typed(stop: Column) -> Column:
        return F.when(stop.isNotNull(), F.struct(*[strict_text(stop[name]).alias(name) for name in STOP.names]))

    timetable = F.struct(
        payload["trainNumber"].alias("trainNumber"),
        strict_text(payload["trainType"]).alias("trainType"),
        strict_text(payload["departureDate"]).alias("departureDate"),
        F.transform(payload["timeTableRows"], typed).alias("timeTableRows"),
    )
    parsed = successful(lookups).withColumn("_parsed", F.from_json(FIRST, TIMETABLE_PAYLOAD))
    return parsed.withColumn("payload", timetable).drop(FIRST, "_parsed")


def decode_responses(responses: DataFrame) -> DataFrame:
    """Successful lookups decoded to typed timetables, one row per response.

    Only the first object of each response array is used; unknown fields are
    ignored, absent or wrongly typed fields are NULL.
    """
    return successful_timetables(responses).select("response_id", "payload.*")


def successful_payloads(responses: DataFrame) -> DataFrame:
    """Successful lookups keyed by the requested run, with their decoded payload.

    Columns: the BIGINT run key of the request, ``requested_at``,
    ``response_id`` and ``payload`` (the first timetable object).
    """
    return successful_timetables(responses).select(*run_key_columns(), "requested_at", "response_id", "payload")


def lookup_outcomes(responses: DataFrame) -> DataFrame:
    """Requests and distinct runs per lookup outcome."""
    return (
        responses.withColumn("outcome", lookup_outcome(F.col("status"), F.col("body")))
        .groupBy("outcome")
        .agg(
            F.count(F.lit(1)).alias("n_requests"),
            F.count_distinct(*RUN_KEYS).alias("n_runs"),
        )
    )


def lookup_failures_to_retry(responses: DataFrame) -> DataFrame:
    """Runs requested but never answered with a usable timetable.

    Keeps the attempt count, the latest request time and that request's
    status (ties on time broken by the larger response id).
    """
    latest = F.struct("requested_at", "response_id")
    return (
        responses.groupBy(*RUN_KEYS)
        .agg(
            F.count(F.lit(1)).alias("attempts"),
            F.max("requested_at").alias("last_requested_at"),
            F.max_by("status", latest).alias("last_status"),
            F.max(is_success(F.col("status"), F.col("body")).cast("int")).alias("_any_ok"),
        )
        .where(F.col("_any_ok") == 0)
        .drop("_any_ok")
    )
