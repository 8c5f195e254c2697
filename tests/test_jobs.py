"""Batch jobs that write: refusal before writing, partition replacement, laws."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from expected import normalise
from railpulse.operators import journeys
from railpulse.plans.delay_facts import NothingToWrite, build_delay_facts, refresh_facts_by_date
from railpulse.schemas import DATED_FACTS, FACTS, POSITIONS, TIMETABLES
from railpulse.sources import archive, facts_store
from railpulse.storage import table_path

UTC = dt.timezone.utc
CUT = dt.datetime(2026, 3, 20, tzinfo=UTC)


def test_job_refuses_to_write_without_timetables(spark, scratch, data_root):
    data_dir = f"{data_root}/sf0.01"
    out = f"{scratch}/facts"
    counts = build_delay_facts(spark, table_path(data_dir, "positions"), table_path(data_dir, "timetables"), out)
    before = normalise(facts_store.read_facts(spark, out).collect())
    assert counts["positions"] >= counts["distinct_runs"] >= counts["timetables_found"]
    assert counts["timetables_found"] >= counts["valid_journeys"] >= counts["facts"] == len(before and list(before.elements()))
    empty = f"{scratch}/no-timetables"
    spark.createDataFrame([], TIMETABLES).write.parquet(empty)
    with pytest.raises(NothingToWrite):
        build_delay_facts(spark, table_path(data_dir, "positions"), empty, out)
    assert normalise(facts_store.read_facts(spark, out).collect()) == before


def test_refresh_by_date_equals_a_full_build_and_is_idempotent(spark, scratch, data_root):
    data_dir = f"{data_root}/sf0.01"
    positions = spark.read.schema(POSITIONS).parquet(table_path(data_dir, "positions"))
    tts = spark.read.schema(TIMETABLES).parquet(table_path(data_dir, "timetables"))
    out = f"{scratch}/by-date"
    facts_store.write_facts_by_date(journeys.delay_facts(positions, tts.where(F.col("fetched_at") <= F.lit(CUT)), True), out)
    changed = tts.where(F.col("fetched_at") > F.lit(CUT))
    dates = refresh_facts_by_date(positions, tts, changed, out)
    assert not dates.isEmpty()
    once = normalise(facts_store.read_facts_by_date(spark, out).collect())
    refresh_facts_by_date(positions, tts, changed, out)
    twice = normalise(facts_store.read_facts_by_date(spark, out).collect())
    full = normalise(journeys.delay_facts(positions, tts, keep_date=True).select(*DATED_FACTS.fieldNames()).collect())
    assert once == twice == full


def test_archive_merge_equals_latest_and_is_idempotent(spark, scratch, data_root):
    tts = spark.read.schema(TIMETABLES).parquet(table_path(f"{data_root}/odd", "timetables"))
    path = f"{scratch}/archive"
    archive.write_archive(tts.where(F.col("fetched_at") <= F.lit(CUT)), path)
    batch = tts.where(F.col("fetched_at") > F.lit(CUT))
    archive.merge_into_archive(spark, path, batch)
    once = normalise(archive.read_archive(spark, path).collect())
    archive.merge_into_archive(spark, path, batch)
    assert normalise(archive.read_archive(spark, path).collect()) == once
    from railpulse.operators.timetables import latest_archive

    assert once == normalise(latest_archive(tts).select(*TIMETABLES.fieldNames()).collect())


def test_write_by_date_replaces_only_present_dates(spark, scratch):
    t = dt.datetime(2026, 2, 1, 8, tzinfo=UTC)
    old = [(1, "A", "X", "Y", t, t, 0, "2026-02-01"), (2, "A", "X", "Y", t, t, 0, "2026-02-02")]
    new = [(3, "B", "X", "Y", t, t, 5, "2026-02-02"), (4, "B", "X", "Y", t, t, 5, None)]
    path = f"{scratch}/facts"
    facts_store.write_facts_by_date(spark.createDataFrame(old, DATED_FACTS), path)
    for _ in range(2):
        facts_store.write_facts_by_date(spark.createDataFrame(new, DATED_FACTS), path)
    got = sorted(r.trainNumber for r in facts_store.read_facts_by_date(spark, path).collect())
    assert got == [1, 3, 4]
    assert [r.trainNumber for r in facts_store.facts_for_dates(spark, path, "2026-02-02", "2026-02-02").collect()] == [3]


def test_csv_export_round_trip(spark, scratch):
    t = dt.datetime(2026, 2, 1, 8, 0, 0, 123456, tzinfo=UTC)
    rows = [
        (1, 'type "quoted"', "A,B", None, t, None, -3, "2026-02-01"),
        (2, "", "C", "D", t, t, 0, None),
        (2, "", "C", "D", t, t, 0, None),
    ]
    df = spark.createDataFrame(rows, DATED_FACTS)
    path = f"{scratch}/csv"
    facts_store.export_csv(df.repartition(2), path)
    back = facts_store.read_csv_export(spark, path)
    assert normalise(back.collect()) == normalise(df.collect())


def test_publish_registers_without_touching_files(spark, scratch):
    t = dt.datetime(2026, 2, 1, 8, tzinfo=UTC)
    path = f"{scratch}/facts"
    spark.createDataFrame([(1, None, "X", None, t, t, 3)] * 2, FACTS).write.parquet(path)
    first = facts_store.register_facts(spark, path, "processed_data").collect()
    again = facts_store.register_facts(spark, path, "processed_data").collect()
    assert len(first) == len(again) == 2
    answer = facts_store.query_facts(
        spark, "SELECT count(*) AS n FROM processed_data WHERE delay_minutes > :d", {"d": 2}
    ).first()
    assert answer.n == 2
    assert len(spark.read.parquet(path).collect()) == 2


def test_refresh_empties_a_date_whose_facts_vanish(spark, scratch):
    t = dt.datetime(2026, 3, 5, 8, tzinfo=UTC)
    good = [("AAA", "DEPARTURE", "2026-03-05T08:00:00.000Z", "2026-03-05T08:04:00.000Z"), ("BBB", "ARRIVAL", None, None)]
    broken = [("AAA", "DEPARTURE", "2026-03-05T08:00:00.000Z", "junk"), ("BBB", "ARRIVAL", None, None)]
    positions = spark.createDataFrame(
        [(n, d, t, None, None, None, None, 2026, 3, 5) for n, d in [(1, "2026-03-05"), (2, "2026-03-06")]], POSITIONS
    )
    first = spark.createDataFrame([(1, "2026-03-05", t, "IC", good), (2, "2026-03-06", t, "IC", good)], TIMETABLES)
    later = spark.createDataFrame([(1, "2026-03-05", t + dt.timedelta(days=1), "IC", broken)], TIMETABLES)
    path = f"{scratch}/by-date"
    facts_store.write_facts_by_date(journeys.delay_facts(positions, first, keep_date=True), path)
    everything = first.unionByName(later)
    rebuilt = refresh_facts_by_date(positions, everything, later, path)
    assert [r.departureDate for r in rebuilt.collect()] == ["2026-03-05"]
    got = [(r.trainNumber, r.departureDate) for r in facts_store.read_facts_by_date(spark, path).collect()]
    assert got == [(2, "2026-03-06")]
    assert normalise(facts_store.read_facts_by_date(spark, path).collect()) == normalise(
        journeys.delay_facts(positions, everything, keep_date=True).select(*DATED_FACTS.fieldNames()).collect()
    )


def test_merge_keeps_archived_runs_of_any_date_text(spark, scratch):
    t = dt.datetime(2026, 2, 1, 8, tzinfo=UTC)
    path = f"{scratch}/archive"
    dates = ["2026/02/01", "2026-02-01", None]
    archive.write_archive(spark.createDataFrame([(n, d, t, "IC", None) for n, d in enumerate(dates)], TIMETABLES), path)
    later = [(n + 10, d, t, "IC", None) for n, d in enumerate(dates)]
    archive.merge_into_archive(spark, path, spark.createDataFrame(later, TIMETABLES))
    assert sorted(r.trainNumber for r in archive.read_archive(spark, path).collect()) == [0, 1, 2, 10, 11, 12]


def test_empty_and_missing_dates_stay_apart(spark, scratch):
    """Spark keeps both in one folder; the stores must not mix them."""
    t = dt.datetime(2026, 3, 5, 8, tzinfo=UTC)
    facts = spark.createDataFrame([(n, "IC", "A", "B", t, t, 0, d) for n, d in enumerate(["", None, "2026-03-05"])], DATED_FACTS)
    for _ in range(2):
        facts_store.write_facts_by_date(facts, f"{scratch}/facts")
    assert normalise(facts_store.read_facts_by_date(spark, f"{scratch}/facts").collect()) == normalise(facts.collect())
    assert [r.trainNumber for r in facts_store.facts_for_dates(spark, f"{scratch}/facts", "", "").collect()] == [0]
    facts_store.empty_dates(spark, f"{scratch}/facts", spark.createDataFrame([("",)], "departureDate string"))
    assert {r.trainNumber for r in facts_store.read_facts_by_date(spark, f"{scratch}/facts").collect()} == {1, 2}

    fetches = spark.createDataFrame([(1, "", t, "IC", None), (1, None, t, "IC", None), (1, "2026-03-05", t, "IC", None)], TIMETABLES)
    archive.write_archive(fetches, f"{scratch}/archive")
    later = spark.createDataFrame([(1, "", t + dt.timedelta(1), "HL", None)], TIMETABLES)
    for _ in range(2):
        archive.merge_into_archive(spark, f"{scratch}/archive", later)
    got = sorted((r.departureDate or str(r.departureDate), r.trainType) for r in archive.read_archive(spark, f"{scratch}/archive").collect())
    assert got == [("", "HL"), ("2026-03-05", "IC"), ("None", "IC")]
