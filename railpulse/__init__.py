"""railpulse: train punctuality analytics on Apache Spark.

The package turns polled train positions and timetable lookups into one
departure-delay fact per train run, and turns those facts into ranked
reports, summary figures and sustained-threshold host alarms.  Everything is
expressed with DataFrame, Spark SQL and Structured Streaming operators so that
Catalyst and adaptive execution pick the physical plan.

Layout:

* ``functions``  - column expressions (stop selection, time parsing, labels)
* ``sources``    - readers and writers (payload decoding, raw landing, facts store)
* ``operators``  - DataFrame -> DataFrame building blocks (runs, timetables,
  journeys, reports, alerts, remote lookup)
* ``plans``      - composed batch jobs and the ``(spark, data_dir)`` runners
* ``streaming``  - the incremental versions of the collector, run detection,
  fact building, route statistics and host alarms
"""
