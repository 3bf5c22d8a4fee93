"""Log lines of MongoDB and ClickHouse servers as structured log rows.

Each parser reads the rows of its service whose body fits the server's format and
leaves every other row as it is. Only its own rows are parsed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skylens.functions.fields import log_service
from skylens.operators.logs import variant_is_number
from skylens.operators.pipelines import SEVERITY_LEVELS, set_entries

# Severity codes of both servers and the levels they stand for.
MONGODB_LEVELS = {"F": "FATAL", "E": "ERROR", "W": "WARN", "I": "INFO", "D1": "DEBUG", "D2": "DEBUG", "D3": "DEBUG", "D4": "DEBUG", "D5": "DEBUG"}
CLICKHOUSE_LEVELS = {
    "Fatal": "FATAL", "Critical": "FATAL", "Error": "ERROR", "Warning": "WARN", "Notice": "INFO", "Information": "INFO",
    "Debug": "DEBUG", "Trace": "TRACE", "Test": "TRACE",
}

_COLOUR = r"(?:\x1b\[[0-9;]*m)*"
#: Time, thread, query, level, component and message; colour codes may stand around each.
CLICKHOUSE_LINE = (
    r"^C(\d{4}\.\d\d\.\d\d \d\d:\d\d:\d\d\.\d{6})C \[ C(\d{1,18})C \] \{C([^}\x1b]*)C\} <C(\w+)C> C(?:([^\s\x1b]+)C:C(?: C|\z))?((?s:.*?))C\z"
).replace("C", _COLOUR)

_EXTRA = {"component": "string", "log_id": "long", "thread_id": "long", "query_id": "string"}


def _levels(code: Column, levels: dict[str, str]) -> Column:
    return F.try_element_at(F.create_map(*[F.lit(x) for pair in levels.items() for x in pair]), code)


def _number(level: Column) -> Column:
    return F.try_element_at(F.create_map(*[x for name, n in SEVERITY_LEVELS.items() for x in (F.lit(name.upper()), F.lit(n))]), level)


def _mongodb(body: Column) -> Column:
    """What a MongoDB line says, or NULL where it doesn't fit."""
    line = F.try_parse_json(body)
    part = lambda path, kind: F.try_variant_get(line, path, kind)
    time, level = part("$.t['$date']", "string").try_cast("timestamp"), _levels(part("$.s", "string"), MONGODB_LEVELS)
    fits = time.isNotNull() & level.isNotNull() & part("$.c", "string").isNotNull() & part("$.id", "long").isNotNull() & part("$.msg", "string").isNotNull()
    return F.when(fits, F.struct(
        (F.unix_micros(time) * 1000).alias("ts_ns"), level.alias("level"), part("$.msg", "string").alias("body"), part("$.c", "string").alias("component"),
        part("$.id", "long").alias("log_id"), F.lit(None).cast("long").alias("thread_id"), F.lit(None).cast("string").alias("query_id"),
        part("$.attr", "map<string,variant>").alias("attributes")))


def _clickhouse(body: Column) -> Column:
    """What a ClickHouse line says, or NULL where it doesn't fit."""
    part = lambda i: F.regexp_extract(body, CLICKHOUSE_LINE, i)
    time, level = F.try_to_timestamp(part(1), F.lit("yyyy.MM.dd HH:mm:ss.SSSSSS")), _levels(part(4), CLICKHOUSE_LEVELS)
    return F.when(time.isNotNull() & level.isNotNull(), F.struct(
        (F.unix_micros(time) * 1000).alias("ts_ns"), level.alias("level"), part(6).alias("body"), F.nullif(part(5), F.lit("")).alias("component"),
        F.lit(None).cast("long").alias("log_id"), part(2).cast("long").alias("thread_id"), F.nullif(part(3), F.lit("")).alias("query_id"),
        F.lit(None).cast("map<string,variant>").alias("attributes")))


def parse_database_logs(logs: DataFrame) -> DataFrame:
    """``logs`` with the lines of services 'mongodb' and 'clickhouse' parsed, and four columns added.

    Time, severity and body are replaced by what the line says; component, log_id,
    thread_id and query_id are new (NULL elsewhere). The members of a MongoDB line's
    ``attr`` join the row's attributes by type, nested ones as JSON text; a member of
    the same name is replaced. Rows that don't fit stay as they are.
    """
    parsed = F.when(log_service() == "mongodb", _mongodb(F.col("body"))).when(log_service() == "clickhouse", _clickhouse(F.col("body")))
    rows = logs.withColumn("_line", parsed)
    said = lambda name, old: F.when(F.col("_line").isNotNull(), F.col(f"_line.{name}")).otherwise(F.col(old))
    kind = F.schema_of_variant

    def added(column: str, wanted, cast: str) -> Column:
        members = F.map_filter("_line.attributes", lambda k, x: wanted(x))
        return F.when(F.col("_line.attributes").isNotNull(), set_entries(F.col(column), F.transform_values(members, lambda k, x: F.try_variant_get(x, "$", cast)))).otherwise(F.col(column))

    level = F.col("_line.level")
    return rows.withColumns({
        "ts_ns": said("ts_ns", "ts_ns"),
        "severity_text": F.coalesce(level, F.col("severity_text")),
        "severity_number": F.coalesce(_number(level), F.col("severity_number")),
        "body": said("body", "body"),
        "attrs_string": added("attrs_string", lambda x: ~variant_is_number(x) & ~kind(x).isin("BOOLEAN", "VOID"), "string"),
        "attrs_number": added("attrs_number", variant_is_number, "double"),
        "attrs_bool": added("attrs_bool", lambda x: kind(x) == "BOOLEAN", "boolean"),
        **{name: F.col(f"_line.{name}").cast(dtype) for name, dtype in _EXTRA.items()},
    }).drop("_line")
