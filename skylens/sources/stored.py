"""Stored tables that named runs write, and scans that read only the days they need.

A run's rows lie in ``<table>/run=<name>/version=<n>/date=<day>``. Running it again
writes the next version, and readers take the newest finished version of each run. So
a repeated run replaces its own rows and adds none, a run that fails halfway changes
nothing, and no file is ever removed here.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skylens.functions.timefn import NS_PER_MS
from skylens.session import prepare, scratch_dir
from skylens.sources.sinks import write_signal


def _versions(spark: SparkSession, table: str, finished: bool) -> dict[str, int]:
    """The newest version of each run of a table; ``finished`` leaves out those that were never completed."""
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{table}/run=*/version=*" + ("/_SUCCESS" if finished else ""))
    found: dict[str, int] = {}
    for status in path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path) or []:
        run, version = re.search(r"/run=([^/]+)/version=(\d+)", status.getPath().toString()).groups()
        found[run] = max(found.get(run, 0), int(version))
    return found


def write_run(df: DataFrame, table: str, run: str = "all", partition_by: Sequence[str] = ("date",), balance: bool = True, sort_by: Sequence[str] = ()) -> DataFrame:
    """Writes ``df`` as the rows of ``run`` in ``table`` and returns the whole table, as :func:`read_runs` does.

    ``balance`` shuffles rows so that each day gets few, evenly sized files; leave it
    out where the rows already lie in order of time.
    """
    if not re.fullmatch(r"[\w.-]+", run):
        raise ValueError(f"a run's name has only letters, digits, '_', '.' and '-': {run!r}")
    spark = df.sparkSession
    version = _versions(spark, table, finished=False).get(run, 0) + 1
    out = df.hint("rebalance", *map(F.col, partition_by)) if balance and partition_by else df
    write_signal(out, f"{table}/run={run}/version={version}", mode="errorifexists", partition_by=list(partition_by) or None, sort_by=tuple(sort_by))
    return read_runs(spark, table, df.schema)


def read_runs(spark: SparkSession, table: str, schema: StructType) -> DataFrame:
    """A stored table: the newest finished version of each of its runs. Filters on ``date`` skip the other days' files."""
    folders = [f"{table}/run={run}/version={version}" for run, version in sorted(_versions(spark, table, finished=True).items())]
    if not folders:
        return spark.createDataFrame([], schema)
    return prepare(spark).read.schema(schema).option("basePath", table).parquet(*folders).select(*schema.names)


def publish(df: DataFrame, name: str, folder: str | None = None, run: str = "all", day: Column | None = None, **layout) -> DataFrame:
    """Writes a report's rows to table ``name`` below ``folder`` and returns what is stored there.

    Without a folder the table lies below the session's checkpoint folder. ``day``
    gives the partition of rows that have no ``date`` column.
    """
    table = f"{folder or scratch_dir(df.sparkSession, 'tables')}/{name}"
    if day is not None:
        return write_run(df.withColumn("date", day), table, run, **layout).drop("date")
    return write_run(df, table, run, **({} if "date" in df.columns else {"partition_by": ()}) | layout)


def in_range(df: DataFrame, time: str, start_ms: int | None = None, end_ms: int | None = None, inclusive_end: bool = False) -> DataFrame:
    """Rows whose ``time`` lies in [start, end), or in [start, end].

    ``time`` is a timestamp, or epoch nanoseconds or milliseconds in a column named
    ``..._ns`` or ``..._ms``. If the table has a ``date`` column, the UTC day of that
    time, days outside the range are not read.
    """
    bound = lambda ms: F.lit(ms * NS_PER_MS) if time.endswith("_ns") else F.lit(ms) if time.endswith("_ms") else F.timestamp_millis(F.lit(ms))
    day = lambda ms: F.to_date(F.timestamp_millis(F.lit(ms)))
    if start_ms is not None:
        df = df.where(F.col(time) >= bound(start_ms))
        df = df.where(F.col("date") >= day(start_ms)) if "date" in df.columns else df
    if end_ms is not None:
        df = df.where(F.col(time) <= bound(end_ms) if inclusive_end else F.col(time) < bound(end_ms))
        df = df.where(F.col("date") <= day(end_ms if inclusive_end else end_ms - 1)) if "date" in df.columns else df
    return df
