"""Stored tables: repeated runs replace their own rows, scans read only the days of their range."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from skylens.functions.timefn import epoch_ms
from skylens.sources.stored import in_range, publish, read_runs, write_run


def rows(spark, days, value="a"):
    """Made-up rows: two for each day, one at midnight and one a millisecond before the next."""
    times = [epoch_ms(f"2026-03-{d:02d}") + ms for d in days for ms in (0, 86_399_999)]
    table = spark.createDataFrame([(t * 1_000_000, value) for t in times], "ts_ns long, v string")
    at = F.timestamp_micros(F.expr("ts_ns div 1000"))
    return table.withColumns({"event_time": at, "date": F.to_date(at)})


def test_a_repeated_run_replaces_only_its_own_rows(spark, tmp_path):
    table = str(tmp_path / "t")
    assert write_run(rows(spark, [1, 2, 3]), table, "a").count() == 6
    assert write_run(rows(spark, [2], "b"), table, "b").count() == 8
    again = write_run(rows(spark, [1, 2], "c"), table, "a")
    assert sorted((r["date"].day, r["v"]) for r in again.collect()) == [(1, "c"), (1, "c"), (2, "b"), (2, "b"), (2, "c"), (2, "c")]
    assert write_run(rows(spark, []), table, "a").count() == 2


def test_an_unfinished_run_is_not_read(spark, tmp_path):
    table = str(tmp_path / "t")
    write_run(rows(spark, [1]), table)
    (tmp_path / "t/run=all/version=2/date=2026-03-01").mkdir(parents=True)
    assert read_runs(spark, table, rows(spark, []).schema).count() == 2
    assert write_run(rows(spark, [1, 2]), table).count() == 4
    with pytest.raises(ValueError):
        write_run(rows(spark, [1]), table, "../x")


@pytest.mark.parametrize("time", ["ts_ns", "event_time"])
def test_ranges_keep_both_ends_and_skip_other_days(spark, tmp_path, time):
    stored = write_run(rows(spark, range(1, 11)), str(tmp_path / "t"))
    found = in_range(stored, time, epoch_ms("2026-03-03"), epoch_ms("2026-03-05"))
    assert [r["date"] for r in found.orderBy("ts_ns").collect()] == [dt.date(2026, 3, d) for d in (3, 3, 4, 4)]
    assert in_range(stored, time, epoch_ms("2026-03-03"), epoch_ms("2026-03-05"), inclusive_end=True).count() == 5
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "date" in plan.split("PartitionFilters: ")[1].split("]")[0]


def test_published_rows_come_back_without_the_partition_column(spark, tmp_path):
    table = rows(spark, [1, 2]).select("ts_ns", "v")
    back = publish(table, "t", str(tmp_path), day=F.to_date(F.timestamp_micros(F.expr("ts_ns div 1000"))))
    assert back.columns == table.columns and sorted(back.collect()) == sorted(table.collect())
    assert publish(table, "t").count() == 4
