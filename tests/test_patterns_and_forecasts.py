"""Database log lines, message patterns, label cardinality, forecasts and clean tables on rows made up here."""

import datetime as dt

from pyspark.sql import functions as F

from skylens.operators import alerts as al
from skylens.operators import metrics as mt
from skylens.operators import patterns as pt
from skylens.operators import tables_ops as to
from skylens.operators.database_logs import parse_database_logs

LOGS = (
    "id string, ts_ns long, severity_text string, severity_number int, body string, attrs_string map<string,string>, "
    "attrs_number map<string,double>, attrs_bool map<string,boolean>, resource map<string,string>"
)


def _parsed(spark, service, *bodies):
    rows = [(str(i), 7, "", 0, body, {"kept": "x", "remote": "old"}, {}, {}, {"service.name": service}) for i, body in enumerate(bodies)]
    return parse_database_logs(spark.createDataFrame(rows, LOGS)).orderBy("id").collect()


def test_mongodb_lines_and_their_attributes(spark):
    line = '{"t":{"$date":"2026-03-05T13:54:07.632+02:00"},"s":"D3","c":"REPL","id":21402,"ctx":"a","msg":"Hi","attr":{"remote":"r","n":5,"ok":true,"x":{"a":[1]},"none":null}}'
    good, plain, cut, unknown = _parsed(spark, "mongodb", line, line.replace(',"attr"', ',"other"'), line[:60], line.replace("D3", "Q"))
    when = int(dt.datetime(2026, 3, 5, 11, 54, 7, tzinfo=dt.timezone.utc).timestamp()) * 10**9 + 632 * 10**6
    assert (good.ts_ns, good.severity_text, good.severity_number, good.body, good.component, good.log_id) == (when, "DEBUG", 5, "Hi", "REPL", 21402)
    assert good.attrs_string == {"kept": "x", "remote": "r", "x": '{"a":[1]}'} and good.attrs_number == {"n": 5.0} and good.attrs_bool == {"ok": True}
    assert plain.body == "Hi" and plain.attrs_string == {"kept": "x", "remote": "old"}
    for row in (cut, unknown):
        assert (row.ts_ns, row.severity_text, row.component) == (7, "", None) and row.body.startswith("{")


def test_clickhouse_lines(spark):
    line = "2026.03.01 11:42:34.217375 [ \x1b[1;36m4093\x1b[0m ] {} <\x1b[1;36mCritical\x1b[0m> Part: first: a\nsecond \x1b[1mb"
    coloured, free, day32, other, null = _parsed(
        spark, "clickhouse", line, "2026.03.01 11:42:34.217375 [ 1 ] {q-1} <Test> Not a part: x", line.replace("03.01", "03.32"), "", None)
    assert (coloured.severity_text, coloured.thread_id, coloured.query_id, coloured.component) == ("FATAL", 4093, None, "Part")
    assert coloured.body == "first: a\nsecond \x1b[1mb" and coloured.ts_ns % 10**9 == 217375000
    assert (free.severity_text, free.query_id, free.component, free.body) == ("TRACE", "q-1", None, "Not a part: x")
    assert day32.ts_ns == 7 and day32.body.startswith("2026.03.32") and other.body == "" and null.body is None


def test_lines_of_other_services_stay(spark):
    (row,) = _parsed(spark, "backup-agent", "2026.03.01 11:42:34.217375 [ 1 ] {} <Test> Probe: x")
    assert row.component is None and row.body.endswith("Probe: x")


def test_message_pattern(spark):
    texts = {
        "GET /cart/17 took 5ms": "GET <*> took <*>", "": "", " \t a  b\r\nnext 1": "a b", "x1": "<*>", "no-digits": "no-digits", " 5 ٥": "<*> ٥",
        "word" * 50_000: "word" * 50_000, "\n1": "",
    }
    rows = spark.createDataFrame([(t,) for t in texts], "body string").select("body", pt.message_pattern(F.col("body")).alias("p")).collect()
    assert {r.body: r.p for r in rows} == texts


def test_failure_drivers(spark):
    def span(i, bad, pod, flag=None):
        return "t", str(i), "s", bad, {"same": "1"}, {"f": flag} if flag is not None else {}, {"pod": pod}

    spans = [span(i, True, "p" if i < 3 else "q", True) for i in range(4)] + [span(i, False, "p" if i == 4 else "q") for i in range(4, 14)]
    only_bad = [("u", "1", "alone", True, {"k": "v"}, {}, {})]
    df = spark.createDataFrame(spans + spans[:2] + only_bad, "trace_id string, span_id string, service string, has_error boolean, attrs_string map<string,string>, attrs_bool map<string,boolean>, resource map<string,string>")
    got = {(r.service, r.scope, r.key, r.value): (r.failed, r.succeeded, r.failed_pct, r.succeeded_pct) for r in pt.failure_drivers(df).collect()}
    assert got == {("s", "resource", "pod", "p"): (3, 1, 75.0, 10.0), ("s", "tag", "f", "true"): (4, 0, 100.0, 0.0), ("alone", "tag", "k", "v"): (1, 0, 100.0, 0.0)}


def test_label_cardinality(spark):
    sets = [{"host": "a", "cpu": "0", "__name__": "m"}, {"cpu": "1", "host": "a", "__name__": "m"}, {"host": "b", "cpu": "0", "__name__": "m"}, {"host": "a", "__name__": "m"}]
    series = spark.createDataFrame([("m", s) for s in [*sets, sets[0]]], "metric string, labels map<string,string>")
    points = spark.createDataFrame([("m",), ("m",), ("other",)], "metric string")
    got = {r.label: (r.series, r.label_values, r.series_without, r.samples) for r in mt.label_cardinality(series, points).collect()}
    # Without cpu, the first two become the fourth; without host, sets with cpu 0 become one.
    assert got == {"cpu": (4, 2, 2, 2), "host": (4, 2, 3, 2)}


def test_time_left(spark):
    day, gib = 86_400_000, 2.0**30
    falls = [("falls", 10 * day + h * 3_600_000, (5 + (23 - h) / 24) * gib) for h in range(24)] + [("falls", 5 * day, 0.0)]
    rows = [*falls, ("grows", day, 1.0), ("grows", day + 1, 2.0), ("once", day, 4.0), ("once", day, 6.0), ("empty", day, 10.0), ("empty", day + 1000, 0.0)]
    got = {r.c: r for r in mt.time_left(spark.createDataFrame(rows, "c string, ts_ms long, value double"), ["c"]).collect()}
    assert abs(got["falls"].days_left - 5) < 1e-9 and abs(got["falls"].per_day + gib) < 1
    assert got["grows"].days_left is None and got["grows"].per_day > 0
    assert (got["once"].free, got["once"].per_day, got["once"].days_left) == (5.0, None, None)
    assert abs(got["empty"].free) < 1e-6


def test_firing_trends_compare_weekdays(spark):
    start, day = 1772928000000, 86_400_000
    rows = [("r", start + 5000, "firing"), ("r", start + day + 5000, "inactive"), ("r", start - 7 * day, "firing"), ("r", start - 7 * day + 3000, "inactive"), ("r", start + 7 * day, "firing")]
    history = spark.createDataFrame([(*r, True) for r in rows], "rule_id string, ts_ms long, overall_state string, overall_state_changed boolean")
    (got,) = al.firing_trends(history, start, 7).collect()
    assert tuple(got) == ("r", dt.date(2026, 3, 8), 1, 86400.0, 1, 3.0)


def test_display_units(spark):
    units = [("percentunit", "percent", 0.5, 50.0), ("bool_1_0", "bool_yes_no", 1.0, 1.0), ("cpm", "rpm", 3.0, 3.0), ("percent", "ms", 2.0, 2.0), ("Bps", "KBs", 1500.0, 1.5)]
    df = spark.createDataFrame(units, "src string, dst string, value double, want double")
    assert df.where(al.convert_unit(F.col("value"), F.col("src"), F.col("dst"), al.DISPLAY_FAMILIES) != F.col("want")).count() == 0


def test_without_copies_keeps_one_whole_row_in_any_order(spark):
    times = [dt.datetime(2026, 3, 1, 23, 59), dt.datetime(2026, 3, 2, 0, 1)]
    rows = [("a", times[1], {"k": "2"}), ("a", times[0], {"k": "1"}), ("a", times[0], {"k": "0"}), ("b", times[1], {})]
    clean = [sorted(to.without_copies(spark.createDataFrame(r, "id string, event_time timestamp, m map<string,string>"), ["id"]).collect(), key=lambda x: x.id) for r in (rows, rows[::-1])]
    assert clean[0] == clean[1] and [(r.id, r.event_time) for r in clean[0]] == [("a", times[0]), ("b", times[1])]
