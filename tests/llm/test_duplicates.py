import hashlib
import random
import re

import pytest

import corpus_pipeline
from skylens.llm import fingerprints, near_duplicates, repeated_lines, reports


def prose(rng, n):
    return [" ".join("".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 7))) for _ in range(n))]


def test_groups_equal_brute_force(spark, no_docs):
    """Made-up texts with chains of edits, so that groups reach further than links."""
    rng, docs = random.Random(5), []
    for _ in range(12):
        words = prose(rng, rng.randint(30, 120))[0].split()
        for _ in range(rng.randint(1, 7)):
            docs.append(" ".join(words))
            words = words.copy()
            words[rng.randrange(len(words))] = "changed" + str(rng.random())[2:6]
    docs += ["one", "ONE", "one two", "", None, docs[0].upper()]
    sets = []
    for text in docs:
        w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets.append({tuple(w[i : i + 3]) for i in range(max(1, len(w) - 2))} if w else set())
    group = list(range(len(docs)))
    for i in range(len(docs)):
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j]):
                a, b = sorted((group[i], group[j]))
                group = [a if g == b else g for g in group]
    table = spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string")
    rows = near_duplicates.near_duplicates(table, k=3, percent=85).orderBy("doc_id").collect()
    assert [r["component_id"] for r in rows] == group
    assert [r["n_shingles"] for r in rows] == [len(s) for s in sets]
    assert [r["kept"] for r in rows] == [g == i for i, g in enumerate(group)]
    assert near_duplicates.near_duplicates(no_docs).count() == 0


def test_repeated_passages_leave_the_later_document(spark, odd_docs, no_docs):
    rng = random.Random(7)
    part = lambda n: prose(rng, n)[0]
    passage, short = part(60), part(10)
    docs = [(1, part(40) + ". " + passage + ". " + part(30)), (2, part(25) + "\n" + passage + "\n" + part(35)), (3, part(50) + "\n" + short), (4, short + "\n" + part(50)), (5, None)]
    docs.append((6, docs[0][1]))
    table = spark.createDataFrame([(i, t, i) for i, t in docs], "doc_id long, text string, extra long")
    rows = {r["doc_id"]: r for r in repeated_lines.without_repeated_lines(table).collect()}
    for i in (1, 3, 4, 5):
        assert rows[i]["text"] == dict(docs)[i] and rows[i]["words_removed"] == 0
    kept = rows[2]["text"].split()
    assert len(set(kept) & set(passage.split())) < 20 and rows[2]["words_removed"] > 45
    assert [w for w in kept if w in docs[1][1].split()] == kept
    assert rows[6]["text"] == "" and rows[6]["words_removed"] == 130 and rows[6]["extra"] == 6
    assert repeated_lines.without_repeated_lines(odd_docs).count() == odd_docs.count()
    assert repeated_lines.without_repeated_lines(no_docs).count() == 0


def test_copies_leave_the_corpus(spark):
    """Made-up texts whose last lines are of every length."""
    rng = random.Random(8)
    docs = [prose(rng, 30)[0] + ".\n" + prose(rng, n)[0] for n in range(1, 25)]
    table = spark.createDataFrame(list(enumerate(docs + docs)), "doc_id long, text string")
    rows = corpus_pipeline.drop_repeated_lines(spark, table, "").orderBy("doc_id").collect()
    assert [tuple(r) for r in rows] == list(enumerate(docs))


def test_short_copies_leave_the_corpus(spark):
    """Made-up texts of 1 to 30 words; those that only begin like another one stay."""
    rng = random.Random(4)
    docs = [prose(rng, n)[0] for n in range(1, 31)]
    longer = [text + " " + prose(rng, 1)[0] for text in docs[:12]]
    table = spark.createDataFrame(list(enumerate(docs + longer + docs)), "doc_id long, text string")
    rows = corpus_pipeline.drop_repeated_lines(spark, table, "").orderBy("doc_id").collect()
    assert [tuple(r) for r in rows] == list(enumerate(docs + longer))


def test_a_text_with_the_id_of_a_near_copy_stays(spark):
    """Made-up texts, one pair of which shares its id."""
    rng = random.Random(3)
    text, other = prose(rng, 80)[0], prose(rng, 80)[0]
    near = text.rsplit(" ", 1)[0] + " changed"
    kept = corpus_pipeline.drop_near_duplicates(spark, spark.createDataFrame([(1, text), (2, near), (2, other), (1, other + " x")], "doc_id long, text string"), "").collect()
    assert len(kept) == 2 and {r.text in (text, near) for r in kept} == {True, False}


def test_alignment_keeps_the_longest_ordered_run():
    assert repeated_lines.aligned([(0, 5), (1, 1), (2, 2), (3, 9), (4, 3)]) == [1, 2, 4]
    assert repeated_lines.aligned([]) == []


def test_fingerprints_tell_similarity(spark, odd_docs, no_docs):
    rng = random.Random(9)
    text = prose(rng, 400)[0]
    words = text.split()
    docs = [(1, text), (2, text.upper()), (3, " ".join(words[:300] + prose(rng, 100)[0].split())), (4, prose(rng, 400)[0])]
    found = fingerprints.fingerprints(spark.createDataFrame(docs, "doc_id long, text string"), ["doc_id"])
    near = found.alias("a").crossJoin(found.alias("b")).where("a.doc_id = 1").select("b.doc_id", fingerprints.likeness("a.fingerprint", "b.fingerprint")).collect()
    near = dict(map(tuple, near))
    assert near[1] == near[2] == 1 and 0.5 < near[3] < 0.95 and near[4] < 0.4
    rows = {r["doc_id"]: r["fingerprint"] for r in fingerprints.fingerprints(odd_docs, ["doc_id"]).collect()}
    assert rows[1] == rows[2] and rows[3] == rows[4] == "0" * 32
    assert fingerprints.fingerprints(no_docs, ["doc_id"]).count() == 0


@pytest.mark.parametrize("radius", [3, 11])
def test_block_tables_find_all_within_the_radius(spark, radius):
    rng = random.Random(11)
    codes = []
    for _ in range(40):
        code = rng.getrandbits(128)
        codes.append(code)
        for _ in range(3):
            codes.append(code ^ sum(1 << b for b in rng.sample(range(128), rng.randint(1, radius + 2))))
    table = spark.createDataFrame([(f"{c:032x}",) for c in codes], "fingerprint string")
    found = {(r["query"], r["fingerprint"]) for r in fingerprints.within(table.withColumnRenamed("fingerprint", "query"), table, radius).collect()}
    assert found == {(f"{a:032x}", f"{b:032x}") for a in codes for b in codes if (a ^ b).bit_count() <= radius}


def test_copies_with_a_changed_word_are_near(spark, tmp_path):
    """Made-up texts of 250 words, each with a copy in which one word is another."""
    rng, docs = random.Random(12), []
    for i in range(0, 1000, 50):
        words = prose(rng, 250)[0].split()
        docs.append((i, " ".join(words)))
        words[rng.randrange(250)] = "changed"
        docs.append((i + 1, " ".join(words)))
    spark.createDataFrame(docs, "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    near = [r["near_documents"] for r in reports.text_fingerprints(spark, str(tmp_path)).where("doc_id % 50 = 0").collect()]
    assert set(near) <= {1, 2} and near.count(2) >= 17


def test_texts_are_shuffled_once_for_fingerprints(spark, tmp_path, monkeypatch):
    """Made-up texts, one of them empty and one row given twice."""
    rng, stored = random.Random(13), []
    docs = [(i, prose(rng, rng.randint(1, 40))[0]) for i in range(60)] + [(60, None)]
    spark.createDataFrame([*docs, docs[7]], "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    keep = reports.store
    monkeypatch.setattr(reports, "store", lambda df, name: (stored.append(df), keep(df, name))[1])
    result = reports.text_fingerprints(spark, str(tmp_path))
    rows = {(r["doc_id"], r["n_chars"], r["edited_sha256"]) for r in result.collect()}
    texts = [text or "" for _, text in docs]
    edit = lambda text, after: text[: len(text) - len(text) // 4] + after[: len(text) // 4]
    wanted = {(i, len(text), hashlib.sha256(edit(text, after).encode()).hexdigest()) for i, (text, after) in enumerate(zip(texts, texts[1:] + texts[:1]))}
    assert rows == wanted | {(7, len(texts[7]), hashlib.sha256(edit(texts[7], texts[7]).encode()).hexdigest())}
    for df in stored:
        df.collect()
    plans = [df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0] for df in [*stored, result]]
    assert sum(plan.count("ReadSchema: struct<doc_id:bigint,text:string>") for plan in plans) == 1
