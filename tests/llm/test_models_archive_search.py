import hashlib
import io
import random

import numpy as np
import pytest

import corpus_pipeline
from skylens.llm import language, nearest, quality, toxicity, web_archive


@pytest.fixture(scope="module")
def labelled_docs(spark):
    """Made-up documents: label 0 shouts, label 1 doesn't; every fifth holds a made-up insult."""
    rng, rows = random.Random(1), []
    for i in range(400):
        words = ["".join(rng.choice("aeiounrst") for _ in range(rng.randint(2, 8))) for _ in range(rng.randint(30, 120))]
        if i % 5 == 0:
            for _ in range(3):
                words[rng.randrange(len(words))] = "blockhead"
        text = " ".join(words)
        rows.append((i, text if i % 3 else text.upper().replace(" ", "!! "), int(i % 3 > 0), int(i % 5 == 0)))
    return spark.createDataFrame(rows, "doc_id long, text string, quality int, toxic int")


@pytest.mark.parametrize(("learn", "score", "label"), [(quality.learn, quality.with_quality, "quality"), (toxicity.learn, toxicity.with_toxicity, "toxic")])
def test_scores_of_documents_that_were_held_out(labelled_docs, odd_docs, no_docs, learn, score, label):
    model = learn(labelled_docs, labelled_docs.where("doc_id % 4 > 0").select("doc_id", label))
    rows = score(labelled_docs.where("doc_id % 4 = 0"), model).select("score", label).collect()
    assert np.mean([(r["score"] >= 0.5) == r[label] for r in rows]) > 0.95
    assert all(0 <= r["score"] <= 1 for r in score(odd_docs, model).collect())
    assert score(no_docs, model).count() == 0
    unlearned = learn(labelled_docs, labelled_docs.where("false").select("doc_id", label))
    assert {round(r["score"], 6) for r in score(odd_docs, unlearned).collect()} == {0.5}


def test_copies_of_a_toxic_document_leave_the_telling_words(spark, labelled_docs):
    """A made-up toxic document of chance words, copied more often than there are others."""
    rng = random.Random(3)
    text = " ".join("".join(rng.choice("bcdfghklmpqvwxyz") for _ in range(8)) for _ in range(300))
    copies = spark.createDataFrame([(1000 + i, text, 1) for i in range(400)], "doc_id long, text string, toxic int")
    docs = labelled_docs.select("doc_id", "text", "toxic").unionByName(copies)
    assert b"blockhead" in toxicity.learn(docs, docs.select("doc_id", "toxic")).toxic


def test_likely_toxic_documents_leave_the_corpus(spark, tmp_path, monkeypatch):
    """The scores are made up."""
    docs = spark.createDataFrame([(1, "a", 0.2), (2, "b", 0.4), (3, "c", 0.6)], "doc_id long, text string, score double")
    docs.write.parquet(str(tmp_path / "labels.parquet"))
    monkeypatch.setattr(toxicity, "learn", lambda docs, labels: None)
    monkeypatch.setattr(toxicity, "with_toxicity", lambda docs, model: docs)
    assert [r["doc_id"] for r in corpus_pipeline.drop_toxic(spark, docs, str(tmp_path)).collect()] == [1]


def test_languages(spark, odd_docs, no_docs):
    """Made-up languages, each with letters of its own preference."""
    rng = random.Random(2)
    letters = {"aa": "aaeourst", "bb": "iiknmzzl", "cc": "äöüßdghh"}
    text = lambda lang: " ".join("".join(rng.choice(letters[lang]) for _ in range(rng.randint(2, 8))) for _ in range(40))
    docs = spark.createDataFrame([(i, text(lang), lang) for i, lang in enumerate(list(letters) * 40)], "doc_id long, text string, lang string")
    model = language.learn(docs.where("doc_id < 80"))
    rows = language.with_language(docs.where("doc_id >= 80"), model).collect()
    assert all(r["lang_pred"] == r["lang"] and r["score"] > 0.5 for r in rows)
    odd = {r["doc_id"]: r for r in language.with_language(odd_docs, model).collect()}
    assert odd[3]["lang_pred"] == odd[4]["lang_pred"] == "und" and odd[3]["ambiguous"]
    assert language.with_language(odd_docs, language.learn(no_docs)).where("lang_pred <> 'und'").count() == 0
    words = language.codewords(9)
    assert min((a != b).sum() for i, a in enumerate(words) for b in words[:i]) > words.shape[1] // 4


def test_archive_restores_pages(spark, tmp_path):
    """Made-up pages: copies, a payload that looks like a record, a null and an address with a line break."""
    html = ["<p>a</p>", "<p>a</p>", "", None, "WARC/1.1\r\n\r\n\r\n", "<p>é</p>\n" * 2000]
    pages = spark.createDataFrame([(9 - i, f"http://x/{i}\r\nEvil: 1", h) for i, h in enumerate(html)], "page_id long, url string, html string")
    web_archive.write_archive(pages, str(tmp_path / "archive"))
    records = web_archive.read_archive(spark, str(tmp_path / "archive"))
    rows = {r["page_id"]: r for r in web_archive.restored(records).collect()}
    assert {i: r["payload"].decode() for i, r in rows.items()} == {9 - i: h or "" for i, h in enumerate(html)}
    assert {i: r["refers_to"] for i, r in rows.items()} == {9: 8, 8: None, 7: 6, 6: None, 5: None, 4: None}
    assert rows[9]["record_type"] == "revisit" and b"WARC-Type: revisit\r\n" in rows[9]["header"]
    with pytest.raises(ValueError, match="digest"):
        list(web_archive.parse(io.BytesIO(bytes(rows[8]["header"]) + b"<p>b</p>\r\n\r\n")))


def test_top_products_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(nearest, "BLOCK", 40)
    rng = np.random.default_rng(4)
    x = rng.integers(-3, 4, (300, 4)) + rng.integers(0, 5, 300)[:, None] * 10
    x[50:120] = x[50]
    rows = [(i, v.tolist()) for i, v in enumerate(x.astype(float))]
    odd = [(900, None), (901, []), (902, [1.0, None]), (903, [float("nan")]), (904, [float("inf")]), (None, [1.0])]
    table = spark.createDataFrame(rows + odd, "vec_id long, v array<double>")
    found = nearest.top_products(table, table.where("vec_id % 20 = 0"), k=7).orderBy("query_id", "rank").collect()
    expected = []
    for q in range(0, 300, 20):
        order = sorted((-int(x[q] @ x[j]), j) for j in range(300) if j != q)[:7]
        expected += [(q, r + 1, j, -s) for r, (s, j) in enumerate(order)]
    assert [tuple(r) for r in found] == expected
    assert nearest.top_products(table.where("false"), table).count() == 0


def test_each_payload_is_stored_once(spark, tmp_path):
    """Made-up pages: repeated page ids, rows without one, and short payloads below the limit."""
    rng = random.Random(1)
    rows = [(rng.choice([None, *range(6)]), f"u{i}", rng.choice(["", "x", "ab", "same", "other"])) for i in range(80)] + [(None, "v", "nameless"), (None, "w", "nameless"), (7, "v", "alone")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    for least in (0, 2):
        folder = str(tmp_path / f"archive-{least}")
        web_archive.write_archive(pages, folder, least)
        found = web_archive.read_archive(spark, folder).collect()
        assert len(found) == len(rows)
        for text in {html for *_, html in rows}:
            digest = hashlib.sha256(text.encode()).hexdigest()
            same = [r for r in found if r["payload_sha256"] == digest]
            ids = sorted(r["page_id"] for r in same if r["page_id"] is not None)
            responses = [r for r in same if r["record_type"] == "response"]
            assert len(responses) == (len(same) if len(text) < least else 1)
            if len(text) >= least:
                first = ids[0] if ids else None
                assert responses[0]["page_id"] == first and all(r["refers_to"] == first for r in same if r["record_type"] == "revisit")
        restored = web_archive.restored(web_archive.read_archive(spark, folder)).collect()
        assert sorted((str(r["page_id"]), bytes(r["payload"]).decode()) for r in restored) == sorted((str(i), html) for i, _, html in rows)
