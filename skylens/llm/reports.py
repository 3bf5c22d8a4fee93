"""Ready-made corpus jobs over a folder of tables (documents, labels, pages, embeddings)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skylens.llm import fingerprints, language, near_duplicates, nearest, packing, pieces, quality, ranked_search, repeated_lines, similar_vectors, toxicity, web_archive
from skylens.llm.learning import fold
from skylens.session import prepare, scratch_dir, store


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return prepare(spark).read.parquet(f"{folder}/{name}.parquet")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 85 % of their three-word shingles, with the first one kept."""
    return near_duplicates.near_duplicates(_table(spark, folder, "documents"), k=3, percent=85)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as token sequences of at most 1024, in as few as best-fit finds."""
    return packing.pack_documents(_table(spark, folder, "documents"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Every document less the passages that an earlier document already has."""
    return repeated_lines.without_repeated_lines(_table(spark, folder, "documents"))


#: A document is predicted to have a label if its score is at least this.
LIKELY = 0.3


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality score, learned from four fifths of the labelled documents."""
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    model = quality.learn(docs, labels.where(fold("doc_id", 5) != 0))
    return _predictions(quality.with_quality(docs.select("doc_id", "text"), model), fold("doc_id", 5) == 0)


def _predictions(scored: DataFrame, held_out) -> DataFrame:
    return scored.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", (F.col("score") >= LIKELY).cast("int").alias("predicted"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity score, learned from three quarters of the labelled documents."""
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    model = toxicity.learn(docs, labels.where(fold("doc_id", 4) != 2))
    return _predictions(toxicity.with_toxicity(docs.select("doc_id", "text"), model), fold("doc_id", 4) == 2)


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's language, learned from two thirds of the documents whose language is known."""
    docs = _table(spark, folder, "documents")
    model = language.learn(docs.where(fold("doc_id", 3) != 1))
    found = language.with_language(docs.select("doc_id", "text"), model)
    return found.select("doc_id", F.coalesce(fold("doc_id", 3) == 1, F.lit(False)).alias("held_out"), "lang_pred", "score", "ambiguous")


def _with_next(docs: DataFrame) -> DataFrame:
    """(range, doc_id, text) with next_id and next_text, the document after it by doc_id; the first follows the last.

    Ranges of ids are ordered each by itself. The first document of each range is
    also given to the range before, so that no range needs another. The rows lie
    dealt out by ``range``, so grouping by it and other columns moves none of them.
    """
    ranges = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cuts = docs.agg(F.percentile_approx("doc_id", [i / ranges for i in range(ranges)], 100 * ranges)).first()[0]
    first = sorted(set(cuts or []) | ({docs.agg(F.min("doc_id")).first()[0]} if cuts else set()))
    starts = F.array(*map(F.lit, first)) if first else F.array().cast("array<bigint>")
    own = F.size(F.filter(starts, lambda s: s <= F.col("doc_id")))
    places = [F.struct(own.alias("range"), F.lit(False).alias("copy")), F.when(F.array_contains(starts, F.col("doc_id")), F.struct((own - 1).alias("range"), F.lit(True).alias("copy")))]
    if first:
        places.append(F.when(F.col("doc_id") == first[0], F.struct(F.lit(len(first)).alias("range"), F.lit(True).alias("copy"))))
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.explode(F.array_compact(F.array(*places))).alias("place")).select("doc_id", "text", "place.*")
    order = Window.partitionBy("range").orderBy("copy", "doc_id", "text")
    found = rows.select("range", "doc_id", "text", "copy", F.lead("doc_id").over(order).alias("next_id"), F.lead("text").over(order).alias("next_text"))
    return found.where("not copy").drop("copy")


#: Of texts of 200 to 300 words with one word changed, 95 % of fingerprints move by so many bits at most;
#: those of unrelated texts hardly ever come so near.
NEAR_BITS = 11

#: Keys over which the copies of one text are dealt.
COPY_SALTS = 16


def text_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy of it, and how near they are.

    The edited copy has its last quarter replaced by the start of the next document.
    ``near_documents``: for ids divisible by 50, how many documents' fingerprints
    differ from it in ``NEAR_BITS`` bits at most, its own included.
    """
    docs = _with_next(_table(spark, folder, "documents"))
    n = F.length("text")
    quarter = F.floor(n / 4).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), n - quarter), F.substring("next_text", F.lit(1), quarter))
    docs = docs.select("range", "doc_id", F.xxhash64("text").alias("row"), "text", edited.alias("edited"), "next_id", F.xxhash64("next_text").alias("next_row"))
    both = docs.select("range", "doc_id", "row", F.explode(F.array(F.struct(F.lit(0).alias("side"), "text"), F.struct(F.lit(1).alias("side"), F.col("edited").alias("text")))).alias("x")).select("range", "doc_id", "row", "x.*")
    codes = fingerprints.fingerprints(both, ["range", "doc_id", "row", "side"])
    pick = lambda side, name: F.max(F.when(F.col("side") == side, F.col("fingerprint"))).alias(name)
    codes = codes.groupBy("range", "doc_id", "row").agg(pick(0, "fingerprint"), pick(1, "edited_fingerprint"))
    about = docs.select("doc_id", "row", n.cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"), "next_id", "next_row")
    same = lambda a, b: (F.col(f"a.{a}").eqNullSafe(F.col(f"b.{b}")))
    # All that needs the texts is in this one table, so that they are shuffled once.
    rows = about.alias("a").join(codes.alias("b"), same("doc_id", "doc_id") & same("row", "row")).select("a.*", "fingerprint", "edited_fingerprint")
    rows = store(rows, "fingerprints")
    found = rows.select("doc_id", "row", "fingerprint").dropDuplicates(["doc_id", "row"])
    following = found.select(F.col("doc_id").alias("next_id"), F.col("row").alias("next_row"), F.col("fingerprint").alias("next_fingerprint"))
    near = fingerprints.within(rows.where("doc_id % 50 = 0").select(F.col("fingerprint").alias("query")), rows, NEAR_BITS)
    sizes = found.groupBy("fingerprint").agg(F.count("*").alias("n"))
    near = near.join(sizes, "fingerprint").groupBy(F.col("query").alias("fingerprint")).agg(F.sum("n").alias("near_documents"))
    # One text may have very many copies, so these are dealt over several keys.
    salts = F.explode(F.array(*map(F.lit, range(COPY_SALTS))))
    asked = rows.where("doc_id % 50 = 0").withColumn("salt", F.pmod(F.xxhash64("doc_id"), F.lit(COPY_SALTS)))
    asked = asked.join(near.withColumn("salt", salts), ["fingerprint", "salt"]).select(*rows.columns, "near_documents")
    rows = asked.unionByName(rows.where("doc_id is null or doc_id % 50 <> 0"), allowMissingColumns=True)
    return rows.join(following, ["next_id", "next_row"], "left").select(
        "doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
        fingerprints.likeness("fingerprint", "edited_fingerprint").alias("near_edited"),
        fingerprints.likeness("fingerprint", "next_fingerprint").alias("near_next"), "near_documents")


def piece_ids(spark: SparkSession, folder: str) -> DataFrame:
    """SentencePiece ids of every document and whether they decode to its text."""
    return pieces.with_pieces(_table(spark, folder, "documents").select("doc_id", "text"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Writes all pages to WARC files that hold each payload once, and lists every record as read back."""
    archive = scratch_dir(spark, "warc")
    web_archive.write_archive(_table(spark, folder, "pages"), archive)
    records = store(web_archive.read_archive(spark, archive), "records")
    rows = web_archive.restored(records, payload=False)
    return rows.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """For every twentieth embedding, in whole steps of 1/64, the 20 others with the highest inner product."""
    rows = _table(spark, folder, "embeddings")
    steps = rows.select("vec_id", F.transform("embedding", lambda x: F.when(F.isnan(x) | (F.abs(x) == float("inf")), x.cast("double")).otherwise(F.floor(x.cast("double") * 64).cast("double"))).alias("v"))
    return nearest.top_products(steps, steps.where("vec_id % 20 = 0"))


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """For every benchmark item, the 20 documents whose terms match it best."""
    return ranked_search.ranked(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"), k=20)


def similar_vector_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings linked by a cosine of 0.95 or more, with the first one kept."""
    return similar_vectors.similar_vectors(_table(spark, folder, "embeddings"), least=0.95)
