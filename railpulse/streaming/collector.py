"""The streaming collector: land each newly arriving poll exactly once.

Polls are deduplicated on ``snapshot_id`` with state kept in the checkpoint
for as long as the query lives, so a poll delivered again, however late and
across restarts, is not landed twice; no watermark is used because polls out
of capture order must still land.  The state holds one id per poll, not the
payloads.  Every micro-batch is landed as the batch collector does it, so both
can fill one folder, and a repeated micro-batch replaces its own polls.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from railpulse.sources.snapshots import write_polls, usable_snapshots
from railpulse.streaming import DEFAULT_TRIGGER


def new_polls_stream(snapshots: DataFrame) -> DataFrame:
    """Usable polls, each ``snapshot_id`` once over the stream."""
    return usable_snapshots(snapshots).dropDuplicates(["snapshot_id"])


def land_batch(path: str) -> Callable[[DataFrame, int], None]:
    """The ``foreachBatch`` function that lands polls under ``path``."""
    return lambda polls, batch_id: write_polls(polls, path)


def start_snapshot_ingest(
    snapshots: DataFrame,
    landing_path: str,
    checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Starts landing a stream of polls under ``landing_path``."""
    return (
        new_polls_stream(snapshots)
        .writeStream.foreachBatch(land_batch(landing_path))
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(**(trigger or DEFAULT_TRIGGER))
        .start()
    )
