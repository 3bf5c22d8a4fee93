"""Ingest of OTLP/JSON batches, log files and syslog on inputs built here."""

import json

from skylens.sources import files

BATCH = "batch_id string, received_ns long, signal string, payload string"


def attr(k, kind, v):
    return {"key": k, "value": {kind: v}}


def log_payload():
    # Made-up log records for the test.
    return json.dumps(
        {
            "resourceLogs": [
                {
                    "resource": {"attributes": [attr("service.name", "stringValue", "svc"), attr("pid", "intValue", "42")]},
                    "scopeLogs": [
                        {
                            "scope": {"name": "lib", "version": "1.0"},
                            "logRecords": [
                                {
                                    "timeUnixNano": "0",
                                    "observedTimeUnixNano": "1772323200000000001",
                                    "severityNumber": 17,
                                    "severityText": "ERROR",
                                    "body": {"stringValue": "boom"},
                                    "attributes": [
                                        attr("a", "stringValue", "x"),
                                        attr("n", "intValue", "7"),
                                        attr("d", "doubleValue", 1.5),
                                        attr("b", "boolValue", True),
                                        attr("a", "stringValue", "y"),
                                    ],
                                },
                                {"timeUnixNano": "1772323200000000005", "body": {"kvlistValue": {"values": []}}},
                            ],
                        }
                    ],
                }
            ]
        }
    )


def test_assemble_records(spark):
    lines = [
        ("/f", 1, "continuation before start\r"),
        ("/f", 2, "2026-03-05 13:14:43,627 INFO [main] started"),
        ("/f", 3, "\tat frame"),
        ("/f", 4, ""),
        ("/f", 5, "2026-03-32 10:00:00,000 ERROR bad day"),
        ("/g", 1, "2026-03-05 13:14:43,627 WARN other file"),
    ]
    df = spark.createDataFrame(lines, "file_path string, line_no long, line string")
    got = {(r["file_path"], r["first_line_no"]): r for r in files.assemble_records(df, files.APP_RECORD_START).collect()}
    assert got[("/f", 1)]["body"] == "continuation before start" and got[("/f", 1)]["level"] is None
    assert got[("/f", 2)]["n_lines"] == 3 and got[("/f", 2)]["body"].endswith("\tat frame\n")
    assert got[("/f", 2)]["level"] == "INFO" and got[("/f", 2)]["ts"] is not None
    assert got[("/f", 5)]["ts"] is None and got[("/f", 5)]["level"] == "ERROR"
    assert got[("/g", 1)]["level"] == "WARN"


def test_parse_syslog(spark):
    lines = [
        ("/n/syslog", 1, "Mar  7 12:41:59 host1 docker/kube-proxy[13435]: dropped"),
        ("/n/syslog", 2, "Mar  7 12:42:09 host1 docker/web-1[42]: hällo: world"),
        ("/n/syslog", 3, "Mar  7 12:42:10 host1 kernel: [1.0] eth0 up"),
        ("/n/syslog", 4, "Mar 17 12:42:1"),
    ]
    df = spark.createDataFrame(lines, "file_path string, line_no long, line string")
    parsed, rejected = files.parse_syslog(df, 2026, "UTC", ["kube-proxy"])
    rows = parsed.collect()
    assert [(r["line_no"], r["container"], r["pid"], r["body"]) for r in rows] == [(2, "web-1", 42, "hällo: world")]
    assert rejected.first()["rejected"] == 2
