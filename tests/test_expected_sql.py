"""Each batch job equals the DuckDB SQL that states its result, on the shared tables."""

import pytest

from expected import assert_same_rows, expected_sql
from railpulse.plans import jobs


def test_cpu_alarm_flags_something_at_larger_scale(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    assert assert_same_rows(jobs.cpu_alarm_job(spark, data_dir), data_dir, expected_sql("operators/cpu_alarm.sql")) > 0
