"""The CSV export and the catalog table on hand-built facts."""

import datetime as dt

import pytest

from railpulse.schemas import DATED_FACTS
from railpulse.sources import facts_store

WHEN = dt.datetime(2026, 3, 5, 8, 1)
# Made-up facts whose texts need quoting: spaces, quotes, a line break, nothing and NULL.
VALUES = {"trainType": [" IC ", 'a "b", c', "x\ny", "", None]}


@pytest.fixture
def facts(spark):
    def value(field, i):
        if field.name in VALUES:
            return VALUES[field.name][i]
        kinds = {"int": i, "timestamp": WHEN, "string": "2026-03-05" if field.name == "departureDate" else "HKI"}
        return kinds[field.dataType.simpleString()]

    return spark.createDataFrame([tuple(value(f, i) for f in DATED_FACTS.fields) for i in range(5)], DATED_FACTS)


def rows(df):
    return sorted(map(repr, df.select(*DATED_FACTS.fieldNames()).collect()))


def test_csv_export_round_trip_in_another_time_zone(spark, facts, scratch):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Helsinki")
    try:
        expected = rows(facts)
        facts_store.export_csv(facts, f"{scratch}/csv")
        assert rows(facts_store.read_csv_export(spark, f"{scratch}/csv")) == expected
        assert "+02:00" not in "".join(r["value"] for r in spark.read.text(f"{scratch}/csv").collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_table_over_facts_by_date(spark, facts, scratch):
    facts.write.partitionBy("departureDate").parquet(f"{scratch}/by_date")
    table = facts_store.register_facts(spark, f"{scratch}/by_date", "facts_by_date", by_date=True)
    assert rows(table) == rows(facts) and dict(table.dtypes)["departureDate"] == "string"
    spark.sql("DROP TABLE facts_by_date")
