"""Polled position payloads: keep usable polls, decode them, land them raw.

A poll is worth landing when its status is below 400 and its body is a JSON
array with at least one element.  Landing writes every element of a poll as
one JSON object per line, verbatim plus the poll's ``snapshot_id`` and
``captured_at``, into ``year=YYYY/month=MM/day=DD/<capture second>_<id>.json``.
Each poll owns its file, so landing the same polls again (or in another split)
gives the same files.  Polls whose files were merged since are left out
(``railpulse.sources.compaction``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from railpulse.functions.clock import capture_partitions
from railpulse.functions.payloads import element_texts, is_nonempty_array, json_elements, strict_text, with_fields
from railpulse.functions.times import parse_instant
from railpulse.schemas import POSITION_PAYLOAD
from railpulse.sources.compaction import not_compacted
from railpulse.sources.named_files import write_named_files

ISO_TEXT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def usable_snapshots(snapshots: DataFrame) -> DataFrame:
    """Polls with a status below 400 and a non-empty JSON array body, unchanged."""
    return snapshots.where(
        F.coalesce(F.col("status") < 400, F.lit(False)) & is_nonempty_array(F.col("body"))
    )


def snapshot_elements(snapshots: DataFrame) -> DataFrame:
    """One row per element of every array body, with the element's JSON text.

    Bodies that are NULL, not JSON, truncated, bare objects or empty arrays
    give no rows.
    """
    return snapshots.select("snapshot_id", "captured_at", F.explode(json_elements(F.col("body"))).alias("element"))


def decode_element(element: Column, schema: T.StructType = POSITION_PAYLOAD) -> Column:
    """Typed fields of one position object (NULL fields when it is not an object)."""
    return F.from_json(element, schema)


def decode_snapshots(snapshots: DataFrame, schema: T.StructType = POSITION_PAYLOAD) -> DataFrame:
    """One row per reported train of every array body, keeping the capture time.

    ``schema`` may add payload fields to the standard ones; they follow the
    standard columns under their own names.
    """
    p = F.col("p")
    standard = set(POSITION_PAYLOAD.fieldNames())
    extras = [p[f.name].alias(f.name) for f in schema.fields if f.name not in standard]
    return (
        snapshot_elements(snapshots)
        .select("snapshot_id", "captured_at", decode_element(F.col("element"), schema).alias("p"))
        .select(
            "snapshot_id",
            "captured_at",
            p["trainNumber"].alias("trainNumber"),
            strict_text(p["departureDate"]).alias("departureDate"),
            parse_instant(p["timestamp"]).alias("position_time"),
            p["speed"].alias("speed"),
            p["accuracy"].alias("accuracy"),
            F.get(p["location"]["coordinates"], 0).alias("longitude"),
            F.get(p["location"]["coordinates"], 1).alias("latitude"),
            *extras,
        )
    )


def capture_partition_values(snapshots: DataFrame) -> DataFrame:
    """Landing partition values and file stamp of each distinct poll."""
    return snapshots.select("snapshot_id", "captured_at").dropDuplicates(["snapshot_id"]).select(
        "snapshot_id", *capture_partitions(F.col("captured_at"))
    )


def poll_files(polls: DataFrame) -> DataFrame:
    """One file per already filtered, deduplicated poll: its name and its lines."""
    year, month, day, stamp = capture_partitions(F.col("captured_at"))
    own = F.struct("snapshot_id", F.date_format("captured_at", ISO_TEXT).alias("captured_at"))
    lines = F.transform(element_texts(F.col("body")), lambda element: F.concat(with_fields(element, own), F.lit("\n")))
    folder = F.concat(F.lit("year="), year, F.lit("/month="), month, F.lit("/day="), day)
    name = F.concat(folder, F.lit("/"), stamp, F.lit("_"), F.col("snapshot_id").cast("string"), F.lit(".json"))
    return polls.select(name.alias("name"), F.array_join(lines, "").alias("text"))


def land_snapshots(snapshots: DataFrame, path: str) -> None:
    """Lands usable polls under ``path``; landing a poll again changes nothing."""
    write_polls(usable_snapshots(snapshots).dropDuplicates(["snapshot_id"]), path)


def write_polls(polls: DataFrame, path: str) -> None:
    """Writes already filtered, deduplicated polls, each into its own file."""
    write_named_files(poll_files(not_compacted(polls, path)), path)
