"""Physical plans: pruning reaches the scan, top-k, no Python, no extra shuffle."""

import contextlib
import datetime as dt
import io
import re

import pytest

from railpulse.operators import journeys
from railpulse.plans import jobs
from railpulse.schemas import DATED_FACTS
from railpulse.sources import facts_store
from railpulse.storage import read_table

PYTHON_NODES = ("PythonUDF", "ArrowEvalPython", "BatchEvalPython", "MapInPandas", "FlatMapGroupsInPandas")


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def data_dir(data_root):
    return f"{data_root}/sf0.01"


def test_capture_range_pushes_down_to_parquet(spark, data_dir):
    text = plan(jobs.runs_for_capture_dates_job(spark, data_dir))
    pushed = re.search(r"PushedFilters: \[(.*)\]", text).group(1)
    assert "year" in pushed and "day" in pushed
    assert re.search(r"ReadSchema: struct<trainNumber:bigint,departureDate:string,captured_at:timestamp,year:int,month:int,day:int>", text)


def test_fact_dates_prune_partitions(spark, data_dir, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("facts"))
    facts_store.write_facts_by_date(read_table(spark, data_dir, "delay_facts", DATED_FACTS), root)
    text = plan(facts_store.facts_for_dates(spark, root, "2026-02-08", "2026-02-14"))
    assert re.search(r"PartitionFilters: \[.*departureDate.*2026-02-08.*2026-02-14", text)


def test_reports_use_top_k_and_read_only_needed_columns(spark, data_dir):
    text = plan(jobs.top_delayed_routes_job(spark, data_dir))
    assert "TakeOrderedAndProject" in text
    assert "ReadSchema: struct<departureStation:string,destinationStation:string,delay_minutes:int>" in text
    assert "PushedFilters: [IsNotNull(delay_minutes), GreaterThan(delay_minutes,0)]" in text


@pytest.mark.parametrize(
    "job",
    [
        jobs.top_routes_from_raw_job,
        jobs.stage_counts_job,
        jobs.build_delay_facts_from_responses_job,
        jobs.decode_snapshots_job,
        jobs.cpu_alarm_job,
        jobs.lookup_failures_to_retry_job,
    ],
)
def test_batch_jobs_stay_in_the_jvm(spark, data_dir, job):
    text = plan(job(spark, data_dir))
    assert not any(node in text for node in PYTHON_NODES)


def test_run_join_reuses_the_aggregation_partitioning(spark, data_dir):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        outcomes = journeys.run_outcomes(jobs._positions(spark, data_dir), jobs._timetables(spark, data_dir))
        text = plan(outcomes)
        facts_plan = plan(journeys.delay_facts(jobs._positions(spark, data_dir), jobs._timetables(spark, data_dir)))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.enabled")
    physical = text.split("\n\n")[0]
    assert "SortMergeJoin" in physical
    assert physical.count("Exchange") == 2
    assert facts_plan.split("\n\n")[0].count("Exchange") == 2


def test_streaming_collector_deduplicates_once(spark, data_dir):
    from railpulse.schemas import SNAPSHOTS
    from railpulse.streaming import read_stream
    from railpulse.streaming.collector import new_polls_stream

    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        new_polls_stream(read_stream(spark, data_dir, SNAPSHOTS)).explain(True)
    optimized = out.getvalue().split("== Optimized Logical Plan ==")[1].split("== Physical Plan ==")[0]
    assert optimized.count("Deduplicate") == 1
