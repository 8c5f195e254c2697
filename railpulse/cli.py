"""Command line: ``spark-submit railpulse/cli.py <command> ...`` or ``python -m railpulse.cli``.

Commands:

* ``build-facts POSITIONS TIMETABLES OUTPUT [--json]`` - the batch job;
  prints the stage counts.
* ``build-facts-from-responses POSITIONS RESPONSES OUTPUT [--json]`` - the
  same facts from the stored lookup log.
* ``lookup-facts RAW SERVICE LOG OUTPUT [--tasks N]`` - the batch job from
  landed raw positions through the timetable service at URL SERVICE; every
  answer is kept in LOG.
* ``refresh RAW SERVICE ARCHIVE LOG FACTS [--tasks N] [--pass NAME]`` - looks
  up every run without a certain delay again and rebuilds the facts of their
  dates; repeat a pass that broke off under the same name.
* ``compact RAW`` - merges the small files of the raw landing folder.
* ``ingest SNAPSHOTS LANDING CHECKPOINT [--every INTERVAL]`` - the streaming
  collector over a folder of snapshot files; without ``--every`` it runs
  until caught up.
* ``report FACTS [--routes K] [--types K]`` - the dashboard's tables and
  summary over a Parquet facts folder.
* ``alarm SAMPLES OUTPUT [--threshold T] [--periods N]`` - writes the flagged
  CPU periods as Parquet and prints how many there are.
"""

from __future__ import annotations

import argparse
import json
import sys

from pyspark.sql import SparkSession


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="railpulse")
    sub = parser.add_subparsers(dest="command", required=True)

    facts = sub.add_parser("build-facts")
    facts.add_argument("positions")
    facts.add_argument("timetables")
    facts.add_argument("output")
    facts.add_argument("--json", action="store_true", help="positions are the raw JSON landing folder")

    from_log = sub.add_parser("build-facts-from-responses")
    from_log.add_argument("positions")
    from_log.add_argument("responses")
    from_log.add_argument("output")
    from_log.add_argument("--json", action="store_true")

    lookup = sub.add_parser("lookup-facts")
    lookup.add_argument("raw")
    lookup.add_argument("service")
    lookup.add_argument("log")
    lookup.add_argument("output")
    lookup.add_argument("--tasks", type=int, default=8, help="tasks that send requests at the same time")

    refresh = sub.add_parser("refresh")
    for name in ("raw", "service", "archive", "log", "facts"):
        refresh.add_argument(name)
    refresh.add_argument("--tasks", type=int, default=8, help="tasks that send requests at the same time")
    refresh.add_argument("--pass", dest="batch", help="name of this pass in the lookup log")

    compact = sub.add_parser("compact")
    compact.add_argument("raw")

    ingest = sub.add_parser("ingest")
    ingest.add_argument("snapshots")
    ingest.add_argument("landing")
    ingest.add_argument("checkpoint")
    ingest.add_argument("--every", help="processing-time trigger such as '1 minute'")
    ingest.add_argument("--files-per-trigger", type=int, default=1000)

    report = sub.add_parser("report")
    report.add_argument("facts")
    report.add_argument("--routes", type=int, default=15)
    report.add_argument("--types", type=int, default=10)

    alarm = sub.add_parser("alarm")
    alarm.add_argument("samples")
    alarm.add_argument("output")
    alarm.add_argument("--threshold", type=float, default=80.0)
    alarm.add_argument("--periods", type=int, default=2)
    return parser


def main(argv: list[str] | None = None) -> int:
    """Runs one command; returns the process exit status."""
    args = _parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"railpulse-{args.command}").getOrCreate()
    fmt = "json" if getattr(args, "json", False) else "parquet"
    if args.command == "build-facts":
        from railpulse.plans.delay_facts import build_delay_facts

        counts = build_delay_facts(spark, args.positions, args.timetables, args.output, positions_format=fmt)
        print(json.dumps(counts))
    elif args.command == "build-facts-from-responses":
        from railpulse.plans.delay_facts import build_delay_facts_from_responses

        answered = build_delay_facts_from_responses(spark, args.positions, args.responses, args.output, fmt)
        print(json.dumps({"runs_answered": answered}))
    elif args.command == "lookup-facts":
        from railpulse.operators.lookup import HttpTransport
        from railpulse.plans.delay_facts import build_delay_facts_by_lookup

        service = HttpTransport(args.service, timeout=10.0)
        print(json.dumps(build_delay_facts_by_lookup(spark, args.raw, service, args.log, args.output, args.tasks)))
    elif args.command == "refresh":
        from railpulse.operators.lookup import HttpTransport
        from railpulse.plans.refresh import refresh_unsettled_runs
        from railpulse.sources.raw_positions import scan_positions

        service, positions = HttpTransport(args.service, timeout=10.0), scan_positions(spark, args.raw)
        places = args.archive, args.log, args.facts
        print(json.dumps(refresh_unsettled_runs(spark, positions, service, *places, args.tasks, args.batch)))
    elif args.command == "compact":
        from railpulse.sources.compaction import compact_raw_store

        print(json.dumps({"merged": compact_raw_store(spark, args.raw)}))
    elif args.command == "ingest":
        from railpulse.schemas import SNAPSHOTS
        from railpulse.streaming import read_stream
        from railpulse.streaming.collector import start_snapshot_ingest

        polls = read_stream(spark, args.snapshots, SNAPSHOTS, files_per_trigger=args.files_per_trigger)
        trigger = {"processingTime": args.every} if args.every else {"availableNow": True}
        start_snapshot_ingest(polls, args.landing, args.checkpoint, trigger).awaitTermination()
    elif args.command == "report":
        from railpulse.operators import reports
        from railpulse.sources.facts_store import read_facts

        facts = read_facts(spark, args.facts)
        top = reports.top_delayed_routes(facts, k=args.routes)
        reports.top_delayed_types(facts, k=args.types).show(args.types, truncate=False)
        reports.route_display(top).show(args.routes, truncate=False)
        reports.route_summary(top).show(truncate=False)
        reports.summary_labels(reports.route_summary(top)).show(truncate=False)
    elif args.command == "alarm":
        from railpulse.operators.alerts import cpu_alarm
        from railpulse.schemas import METRIC_SAMPLES

        samples = spark.read.schema(METRIC_SAMPLES).parquet(args.samples)
        flagged = cpu_alarm(samples, threshold=args.threshold, periods_in_row=args.periods)
        flagged.write.mode("overwrite").parquet(args.output)
        print(json.dumps({"flagged_periods": spark.read.parquet(args.output).count()}))
    return 0


if __name__ == "__main__":
    sys.exit(main())
