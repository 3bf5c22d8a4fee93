"""skylens: observability analytics on Apache Spark.

Logs, spans and metric samples are plain DataFrames. Each operator is a
function from DataFrames (and parameters) to a DataFrame, so a whole query
stays one lazy plan that Catalyst optimises and Spark executes in parallel.

Sub-packages:

- ``sources``   readers for the stored signal tables and ingest of raw inputs
                (OTLP/JSON batches, log files, syslog).
- ``functions`` Column-level helpers: attribute access, filters, time buckets,
                percentiles, units, formatting.
- ``operators`` DataFrame -> DataFrame building blocks: traces, services,
                metrics, series functions, formulas, alerts, pipelines, ...
- ``plans``     ready-made jobs with fixed parameters that read the signal
                tables from a folder and return a result DataFrame.
- ``streaming`` Structured Streaming jobs over the same schemas.
"""

__version__ = "0.1.0"
