"""Remote timetable lookup: one request per distinct run, on the executors.

Requests run inside ``mapInPandas`` tasks: each task opens one client from
the transport, keeps a few requests in flight on it and returns status,
body and error for every request, failures included.  Concurrency is the
number of partitions the runs are spread over, set explicitly because the
number of partitions a shuffle leaves is sized by bytes, not by latency.

Requests are side effects, and a retried task repeats them.  ``fetch_into_log``
stores their outcomes in small parts, so that little is ever repeated, and
everything else runs from that log; ``lookup_timetables`` decodes the same rows
the stored log gives.
"""

from __future__ import annotations

import datetime as dt
import threading
import urllib.error
import urllib.request
import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from typing import Callable, Iterator, Protocol

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from railpulse.operators.runs import lookup_requests
from railpulse.operators.timetables import successful_timetables
from railpulse.schemas import RESPONSES, RUN_KEYS
from railpulse.storage import create_table, work_dir

Result = tuple  # (status or None, body or None, error or None)


class Transport(Protocol):
    """Opens a client on an executor; the client answers one request path.

    Implementations are pickled to the executors, so they hold settings only
    and create their connections in ``open``.
    """

    def open(self) -> Callable[[str], Result]: ...

# Responses that a task holds before it passes them on.
SLICE = 200

# Requests that a task sends before their outcomes are stored; a lost task repeats no more.
TASK_REQUESTS = 1000

# How often outcomes are stored at most, so that storing takes no longer for more runs; tasks then send more requests.
MOST_PARTS = 10

FETCH_SCHEMA = (
    "trainNumber BIGINT, departureDate STRING, request_path STRING, "
    "requested_at TIMESTAMP, status INT, body STRING, error STRING"
)


@dataclass(frozen=True)
class HttpTransport:
    """GET ``base_url + path`` with a per-request timeout in seconds.

    Each worker thread keeps one HTTP session, so connections are reused
    across the requests of a task (``requests`` when installed, else
    ``urllib`` without keep-alive).
    """

    base_url: str
    timeout: float = 10.0

    def open(self) -> Callable[[str], Result]:
        base = self.base_url.rstrip("/") + "/"
        try:
            import requests
        except ImportError:
            return self._open_urllib(base)
        local = threading.local()

        def get(path: str) -> Result:
            session = getattr(local, "session", None)
            if session is None:
                session = local.session = requests.Session()
            try:
                resp = session.get(base + path, timeout=self.timeout)
                return resp.status_code, resp.text, None
            except Exception as exc:  # timeouts, resets, DNS failures
                return None, None, f"{type(exc).__name__}: {exc}"

        return get

    def _open_urllib(self, base: str) -> Callable[[str], Result]:
        opener = urllib.request.build_opener()

        def get(path: str) -> Result:
            try:
                with opener.open(base + path, timeout=self.timeout) as resp:
                    return resp.status, resp.read().decode("utf-8", "replace"), None
            except urllib.error.HTTPError as exc:
                return exc.code, exc.read().decode("utf-8", "replace"), None
            except Exception as exc:  # timeouts, resets, DNS failures
                return None, None, f"{type(exc).__name__}: {exc}"

        return get


@dataclass(frozen=True)
class UnconfiguredTransport:
    """Answers every request with an error; used when no service is configured."""

    message: str = "no timetable service configured"

    def open(self) -> Callable[[str], Result]:
        return lambda path: (None, None, self.message)


def fetch_payloads(
    requests: DataFrame, transport: Transport, partitions: int = 8, per_task: int = 4
) -> DataFrame:
    """Issues one request per row of ``requests`` and keeps every outcome.

    ``requests`` has ``trainNumber``, ``departureDate`` and ``request_path``.
    Each task keeps at most ``per_task`` requests in flight on one client,
    so the service sees at most ``partitions * per_task`` at a time.
    """

    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        get = transport.open()

        def timed(path: str):
            started = pd.Timestamp(dt.datetime.now(dt.timezone.utc))
            return (started, *get(path))

        with ThreadPoolExecutor(max_workers=max(per_task, 1)) as pool:
            for pdf in (batch[i : i + SLICE] for batch in batches for i in range(0, len(batch), SLICE)):
                results = list(pool.map(timed, pdf["request_path"]))
                stamps = [r[0] for r in results]
                statuses = [r[1] for r in results]
                bodies = [r[2] for r in results]
                errors = [r[3] for r in results]
                yield pd.DataFrame(
                    {
                        "trainNumber": pdf["trainNumber"],
                        "departureDate": pdf["departureDate"],
                        "request_path": pdf["request_path"],
                        "requested_at": stamps,
                        "status": pd.array(statuses, dtype="Int32"),
                        "body": bodies,
                        "error": errors,
                    }
                )

    return (
        requests.select("trainNumber", "departureDate", "request_path")
        .repartition(partitions)
        .mapInPandas(fetch, FETCH_SCHEMA)
    )


def as_lookup_log(fetched: DataFrame) -> DataFrame:
    """Fetch results in the columns of the stored lookup log (``responses``).

    ``response_id`` is a hash of the run key and the request time, so it is
    the same however often the stored rows are read.
    """
    return fetched.select(
        F.xxhash64("trainNumber", "departureDate", "requested_at").alias("response_id"),
        "trainNumber",
        "departureDate",
        "requested_at",
        "status",
        "body",
        "error",
    )


LOG = T.StructType(RESPONSES.fields + [T.StructField("fetch_batch", T.StringType())])


def fetch_into_log(
    spark, requests: DataFrame, transport: Transport, log_path: str, partitions: int = 8, batch: str | None = None
) -> DataFrame:
    """Issues the requests once and appends every outcome to the log at ``log_path``.

    Outcomes are stored after every ``partitions * TASK_REQUESTS`` requests, or in
    ``MOST_PARTS`` equal parts where there are more requests than that.  To go on after a crash, call again with the same ``batch`` name: runs that the log
    holds under it are not requested again.

    Returns the rows of the batch, read back from storage: later actions (and a
    lost executor) read the stored rows instead of requesting again.  The log
    has the schema of the ``responses`` table, so the responses-based batch job
    runs on it unchanged.
    """
    batch = batch or uuid.uuid4().hex
    create_table(spark, LOG, log_path, "fetch_batch")

    def stored() -> DataFrame:
        return spark.read.schema(LOG).parquet(log_path).where(F.col("fetch_batch") == batch).drop("fetch_batch")

    waiting_path = work_dir(spark, "lookup-requests")
    requests.join(stored().select(*RUN_KEYS), RUN_KEYS, "left_anti").write.parquet(waiting_path)
    waiting = spark.read.schema(requests.schema).parquet(waiting_path)
    parts = min(-(-waiting.count() // (partitions * TASK_REQUESTS)), MOST_PARTS)
    for part in range(parts):
        due = waiting.where(F.pmod(F.xxhash64(*RUN_KEYS), F.lit(parts)) == part)
        (
            as_lookup_log(fetch_payloads(due, transport, partitions))
            .withColumn("fetch_batch", F.lit(batch))
            .write.mode("append")
            .partitionBy("fetch_batch")
            .parquet(log_path)
        )
    return stored()


def decode_lookups(fetched: DataFrame) -> DataFrame:
    """Timetables of successful lookups: first object of each array body."""
    return successful_timetables(fetched).select("payload.*")


def lookup_timetables(
    positions: DataFrame, transport: Transport, partitions: int = 8, log_path: str | None = None
) -> DataFrame:
    """Fetches the timetable of every distinct sighted run (NULL keys never asked).

    With ``log_path`` every outcome is first stored in the lookup log there
    and the timetables are decoded from the stored rows, so later actions do
    not request again.  Without it the result is lazy: each action on it
    sends the requests anew.
    """
    requests = lookup_requests(positions)
    if log_path is not None:
        return decode_lookups(fetch_into_log(positions.sparkSession, requests, transport, log_path, partitions))
    return decode_lookups(fetch_payloads(requests, transport, partitions))
