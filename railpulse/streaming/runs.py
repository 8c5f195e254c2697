"""New train runs and their delay facts as positions arrive.

Each run is emitted the first time it is seen.  The emitted runs themselves are
the memory: they are stored by departure date, and a micro-batch is compared
with the stored runs of its own dates only.  So a run is never emitted twice or
lost, however late it is seen, and history is not rescanned.  Sightings are
reduced to runs before they are shuffled: a run that is reported all the time
sends one row per task.

Facts of new runs are joined per micro-batch with the stored journeys of
only the departure dates in that micro-batch, so a date-partitioned journeys
table is read a few folders at a time rather than in full for every batch.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from railpulse.operators.journeys import facts_from_journeys, latest_journeys
from railpulse.operators.runs import distinct_runs
from railpulse.operators.timetables import RUN_DATE, RUN_TRAIN
from railpulse.schemas import DATED_FACTS, FACT_COLUMNS, RUN_KEYS
from railpulse.storage import create_table, folder_text, rows_with_keys, text_of_folder
from railpulse.streaming import DEFAULT_TRIGGER
from railpulse.streaming.batches import BATCH, batch_table_schema, read_batch_table, write_batch

RUNS = batch_table_schema(T.StructType([T.StructField("trainNumber", T.LongType())]), "departureDate", T.StringType())


def store_new_runs(positions: DataFrame, batch_id: int, path: str) -> DataFrame:
    """Stores the runs of one micro-batch that no earlier one had at ``path``, and returns them.

    A micro-batch that is repeated after a failure finds the same runs again.
    """
    spark = positions.sparkSession
    seen = distinct_runs(positions).withColumn("departureDate", folder_text(F.col("departureDate"))).persist()
    try:
        earlier = read_batch_table(spark, path, RUNS).where(F.col(BATCH) < batch_id)
        known = rows_with_keys(earlier, "departureDate", seen.select("departureDate"))
        write_batch(seen.join(known, RUN_KEYS, "left_anti"), path, batch_id, "departureDate")
    finally:
        seen.unpersist()
    return read_new_runs(spark, path, batch_id)


def read_new_runs(spark: SparkSession, path: str, batch_id: int | None = None) -> DataFrame:
    """The runs that a stream has emitted so far, or in one micro-batch."""
    runs = read_batch_table(spark, path, RUNS)
    if batch_id is not None:
        runs = runs.where(F.col(BATCH) == batch_id)
    return runs.select("trainNumber", text_of_folder(F.col("departureDate")).alias("departureDate"))


def run_journeys(timetables: DataFrame) -> DataFrame:
    """The static side of the fact stream: each run's latest journey."""
    return latest_journeys(timetables)


def _start(positions: DataFrame, write: Callable, runs_path: str, checkpoint: str, trigger: dict | None) -> StreamingQuery:
    create_table(positions.sparkSession, RUNS, runs_path, "departureDate", BATCH)
    return (
        positions.select(*RUN_KEYS)
        .writeStream.foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or DEFAULT_TRIGGER))
        .start()
    )


def start_new_runs(positions: DataFrame, path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Adds each newly seen run to the table at ``path``; read it with ``read_new_runs``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        store_new_runs(batch, batch_id, path)

    return _start(positions, write, path, checkpoint, trigger)


def facts_of_runs(runs: DataFrame, journeys: DataFrame) -> DataFrame:
    """The dated facts of ``runs``, from the journeys of their departure dates only."""
    candidates = rows_with_keys(journeys, RUN_DATE, runs.select("departureDate"))
    same = (runs["trainNumber"] == candidates[RUN_TRAIN]) & (runs["departureDate"] == candidates[RUN_DATE])
    return facts_from_journeys(runs.join(candidates, same).select(candidates["*"]), keep_date=True)


STREAM_FACTS = batch_table_schema(DATED_FACTS, "departureDate", T.StringType())


def read_stream_facts(spark: SparkSession, path: str) -> DataFrame:
    """The facts a fact stream has stored, in the fact columns."""
    return read_batch_table(spark, path, STREAM_FACTS).select(*FACT_COLUMNS)


def start_delay_facts(
    positions: DataFrame, journeys: DataFrame, path: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Appends the facts of newly seen runs to the table at ``path``.

    Facts are stored by departure date, then batch id, so a repeated micro-batch
    never adds rows twice; read them with ``read_stream_facts``.  ``journeys``
    is keyed like ``run_journeys``; partition it by ``_run_date`` to let each
    micro-batch read only its dates.  The runs seen lie beside the checkpoint.
    """
    runs_path = f"{checkpoint.rstrip('/')}-runs"

    def write(batch: DataFrame, batch_id: int) -> None:
        new = store_new_runs(batch, batch_id, runs_path)
        write_batch(facts_of_runs(new, journeys), path, batch_id, "departureDate")

    return _start(positions, write, runs_path, checkpoint, trigger)
