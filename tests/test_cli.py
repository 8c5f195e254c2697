"""The command line runs the batch job and the alarm."""

import datetime as dt
import json

from railpulse.cli import main
from railpulse.sources.snapshots import land_snapshots


def test_build_facts_and_alarm(spark, data_root, scratch, capsys):
    data_dir = f"{data_root}/sf0.01"
    assert main(["build-facts", f"{data_dir}/positions.parquet", f"{data_dir}/timetables.parquet", f"{scratch}/facts"]) == 0
    counts = json.loads(capsys.readouterr().out.strip().splitlines()[-1])
    assert counts["facts"] == spark.read.parquet(f"{scratch}/facts").count() > 0
    assert main(["alarm", f"{data_dir}/metric_samples.parquet", f"{scratch}/alarm", "--threshold", "60"]) == 0
    flagged = json.loads(capsys.readouterr().out.strip().splitlines()[-1])["flagged_periods"]
    assert flagged == spark.read.parquet(f"{scratch}/alarm").count()
    assert main(["report", f"{scratch}/facts", "--routes", "3"]) == 0
    assert "Avg Delay (min)" in capsys.readouterr().out


def test_ingest_lands_polls_until_caught_up(spark, data_root, scratch):
    from railpulse.plans.jobs import landed_snapshot_rows

    source = f"{scratch}/snapshots"
    spark.read.parquet(f"{data_root}/sf0.01/snapshots.parquet").write.parquet(source)
    args = ["ingest", source, f"{scratch}/landed", f"{scratch}/checkpoint", "--files-per-trigger", "1"]
    assert main(args) == 0
    assert main(args) == 0
    landed = landed_snapshot_rows(spark, f"{scratch}/landed").collect()
    usable = spark.read.parquet(source).where("status < 400 AND json_array_length(body) > 0")
    expected = usable.dropDuplicates(["snapshot_id"]).selectExpr("sum(json_array_length(body))").first()[0]
    assert len(landed) == expected
