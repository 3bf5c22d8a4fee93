"""Ingest of text files read line by line: multi-line application logs and syslog."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# A new application log record starts with a date and time.
APP_RECORD_START = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}"

# Leading 'YYYY-MM-DD HH:MM:SS,mmm' of a record and the word after it.
APP_TIMESTAMP = r"^(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2},\d{3})"
APP_LEVEL = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(?:,\d+)? (INFO|DEBUG|WARN|ERROR)(?!\S)"

# 'Mon D HH:MM:SS HOST docker/CONTAINER[PID]: BODY', D possibly space-padded.
SYSLOG_LINE = r"(?s)^([A-Z][a-z]{2}) +(\d{1,2}) (\d{2}:\d{2}:\d{2}) (\S+) docker/([^\[\s]+)\[(\d+)\]: (.*)$"


def assemble_records(lines: DataFrame, start_pattern: str, block_lines: int = 100_000) -> DataFrame:
    """Group file lines into records: a line matching ``start_pattern`` opens a record.

    Lines before a file's first start line form one record of their own. Each
    line's record is the latest start line at or before it. That running
    maximum is taken within blocks of ``block_lines`` lines of a file, and a
    block's lines before its first start take the last start of the earlier
    blocks from a summary with one row per block, so a very large file is
    spread over many tasks. Records are then rebuilt with one aggregation.
    """
    clean = lines.select("file_path", "line_no", F.regexp_replace("line", "\r$", "").alias("line"))
    is_start = F.coalesce(F.col("line").rlike(start_pattern), F.lit(False))
    clean = clean.withColumns({"_is_start": is_start, "_block": F.call_function("div", F.col("line_no"), F.lit(block_lines))})
    w = Window.partitionBy("file_path", "_block").orderBy("line_no").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = clean.withColumn("_local", F.max(F.when(F.col("_is_start"), F.col("line_no"))).over(w))
    blocks = clean.groupBy("file_path", "_block").agg(F.max(F.when(F.col("_is_start"), F.col("line_no"))).alias("_last"))
    # One row per block of a file: the last start line of all earlier blocks.
    wb = Window.partitionBy("file_path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select("file_path", "_block", F.max("_last").over(wb).alias("_carry"))
    tagged = local.join(blocks, ["file_path", "_block"]).withColumn("_start", F.coalesce(F.col("_local"), F.col("_carry")))
    rec = tagged.groupBy("file_path", "_start").agg(
        F.min("line_no").alias("first_line_no"),
        F.count(F.lit(1)).alias("n_lines"),
        F.array_sort(F.collect_list(F.struct("line_no", "line"))).alias("_lines"),
    )
    body = F.array_join(F.transform("_lines", lambda x: x["line"]), "\n")
    first = F.element_at("_lines", 1)["line"]
    ts_text = F.regexp_extract(first, APP_TIMESTAMP, 1)
    ts = F.when(F.col("_start").isNotNull() & (ts_text != ""), F.try_to_timestamp(ts_text, F.lit("yyyy-MM-dd HH:mm:ss,SSS")))
    level = F.when(F.col("_start").isNotNull() & first.rlike(APP_LEVEL), F.regexp_extract(first, APP_LEVEL, 1))
    return rec.select("file_path", "first_line_no", "n_lines", body.alias("body"), ts.alias("ts"), level.alias("level"))


def records_as_logs(records: DataFrame) -> DataFrame:
    """Assembled records as rows of the log table, with their file in the attribute ``log.file.path``.

    A record without a readable time has ``ts_ns`` 0 and no day.
    """
    return records.select(
        F.coalesce(F.unix_micros("ts") * 1000, F.lit(0)).alias("ts_ns"),
        F.coalesce("level", F.lit("")).alias("severity_text"),
        "body",
        F.create_map(F.lit("log.file.path"), F.col("file_path")).alias("attrs_string"),
        F.col("ts").alias("event_time"),
        F.to_date("ts").alias("date"),
    )


def parse_syslog(lines: DataFrame, year: int, tz: str, exclude: Sequence[str] = ()) -> tuple[DataFrame, DataFrame]:
    """(parsed lines, rejected-line count) of container syslog lines."""
    line = F.col("line")
    ok = F.coalesce(line.rlike(SYSLOG_LINE), F.lit(False))

    def g(i: int):
        return F.regexp_extract(line, SYSLOG_LINE, i)

    text = F.concat(F.lit(f"{year} "), g(1), F.lit(" "), g(2), F.lit(" "), g(3))
    ts = F.to_utc_timestamp(F.try_to_timestamp(text, F.lit("yyyy MMM d HH:mm:ss")), F.lit(tz))
    parsed = lines.where(ok).select(
        "file_path",
        "line_no",
        ts.alias("ts"),
        g(4).alias("host"),
        g(5).alias("container"),
        g(6).try_cast("int").alias("pid"),
        g(7).alias("body"),
    )
    if exclude:
        parsed = parsed.where(~F.col("container").isin(*exclude))
    rejected = lines.agg(F.count_if(~ok).alias("rejected"))
    return parsed, rejected
