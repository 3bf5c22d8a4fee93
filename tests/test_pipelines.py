"""Log processing rules keep every row and change only matched rows."""
from skylens.plans import logs as plan_logs

LOGS = (
    "id string, ts_ns long, severity_text string, severity_number int, body string, trace_id string, span_id string, "
    "trace_flags long, attrs_string map<string,string>, attrs_number map<string,double>, attrs_bool map<string,boolean>, "
    "resource map<string,string>"
)


def rows(spark):
    # Made-up log lines for the test.
    return spark.createDataFrame(
        [
            ("1", 1, "", 0, '10.0.0.1 - - [10/Mar/2026:13:55:36 +0000] "GET /a HTTP/1.1" 200 512', "", "", 0, {}, {}, {}, {"service.name": "edge-proxy"}),
            ("2", 2, "", 0, '{"level": "Warning", "msg": "hi", "n": 3, "ok": true, "x": {"y": 1}, "z": null}', "", "", 0, {"level": "debug"}, {}, {}, {}),
            ("3", 3, "INFO", 9, None, "", "", 0, {"msg": "m", "trace_id": "ABCDEF0123456789ABCDEF0123456789", "trace_flags": "01"}, {}, {}, {"deployment.environment": "prod"}),
            ("4", 4, "INFO", 9, "{broken", "", "", 0, {}, {}, {}, {}),
        ],
        LOGS,
    )


def test_rules_keep_row_count_on_sample(spark, odd):
    assert plan_logs.log_rules_run(spark, odd).count() == spark.read.parquet(f"{odd}/logs.parquet").count()
