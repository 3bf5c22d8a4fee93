"""Writers for stored tables and exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skylens.session import prepare


def write_signal(
    df: DataFrame,
    path: str,
    mode: str = "append",
    partition_by: str | None = "date",
    sort_by: tuple[str, ...] = (),
    bloom_columns: tuple[str, ...] = ("trace_id",),
) -> None:
    """Write a signal table as Parquet, partitioned by day.

    Rows are sorted within each output file by ``sort_by`` so that Parquet
    min/max statistics can skip row groups on time and id filters; columns in
    ``bloom_columns`` get Parquet Bloom filters, so lookups of one trace id
    skip the row groups that cannot hold it.
    """
    out = df.sortWithinPartitions(*sort_by) if sort_by else df
    writer = out.write.mode(mode)
    for column in bloom_columns:
        if column in df.columns:
            writer = writer.option(f"parquet.bloom.filter.enabled#{column}", "true")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)


# Options that make a CSV file read back to exactly the written strings:
# quotes are doubled, whitespace is kept, embedded newlines are allowed.
CSV_WRITE_OPTIONS = {
    "header": "true",
    "escape": '"',
    "quoteAll": "false",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# A field that is only a quoted empty string is read as this marker, so that
# it stays distinct from a missing (NULL) field.
_EMPTY_MARKER = "\u0001"

CSV_READ_OPTIONS = {
    "header": "true",
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "emptyValue": _EMPTY_MARKER,
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write every column as text: numbers in plain decimal, NULL as an empty field."""
    text = df.select(*[F.col(c).cast("string").alias(c) for c in df.columns])
    text.write.mode("overwrite").options(**CSV_WRITE_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV folder written by :func:`write_csv`; all columns STRING."""
    prepare(spark)
    df = spark.read.options(**CSV_READ_OPTIONS).csv(path)
    return df.select(
        *[F.when(F.col(c) == _EMPTY_MARKER, F.lit("")).otherwise(F.col(c)).alias(c) for c in df.columns]
    )
