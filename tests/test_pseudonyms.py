"""User ids and their pseudonyms, on rows made up here and on the sample tables."""

import re

from skylens.operators.pseudonyms import pseudonymize, users
from skylens.plans import logs as reports
from skylens.sources.stored import read_runs
from skylens.sources import tables

ID = re.compile(r"(?<![A-Za-z0-9_-])u-[0-9]+(?![A-Za-z0-9_])")


def test_ids_are_replaced_everywhere(spark):
    texts = ["u-7 met u-12, menu-3", "u-7", "xu-7 u-7a u-7_ U-7 u- -u-7", "", None, "(u-7)u-7.", "u-07-u-8"]
    rows = [(i, t, {"u-1": t or ""}, [("e", {"k": "u-9" if i == 1 else "x"})]) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "i int, body string, attrs map<string,string>, events array<struct<name:string,attrs:map<string,string>>>")
    names = {}
    for i, t in enumerate(texts):
        for user in set(ID.findall(t or "")) | ({"u-9"} if i == 1 else set()):
            names[user] = names.get(user, 0) + 1
    counts = {r.pseudonym: r.n for r in users(df, "k", "n").collect()}
    assert sorted(counts.values()) == sorted(names.values()) and len(counts) == len(names) == 4
    changed = pseudonymize(df, "k")
    assert changed.dtypes == df.dtypes and users(changed, "k", "n").count() == 0
    back = {p: i for i, p in enumerate(counts)}
    for row, (_, text, attrs, events) in zip(changed.orderBy("i").collect(), rows):
        assert (row.body is None) == (text is None)
        assert ID.sub("*", text or "") == re.sub("|".join(back), "*", row.body or "") == re.sub("|".join(back), "*", row.attrs["u-1"])
        assert ID.sub("*", events[0][1]["k"]) == re.sub("|".join(back), "*", row.events[0].attrs["k"])


def test_written_tables_hold_no_id(spark, odd, tmp_path):
    found = reports.pseudonymize_users(spark, odd, str(tmp_path)).collect()
    assert found and all(r.log_rows + r.span_rows > 0 for r in found)
    for name in ("logs", "spans"):
        before = tables.read_table(spark, odd, name)
        after = read_runs(spark, f"{tmp_path}/{name}", before.schema)
        assert after.count() == before.count() and users(after, "k", "n").count() == 0
