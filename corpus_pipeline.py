"""From raw documents to packed token sequences.

Each stage takes (spark, docs, folder), where ``folder`` holds the labels, and
works on everything that the stage before it kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skylens.llm import near_duplicates, packing, quality, repeated_lines, toxicity
from skylens.session import prepare, store


#: A document is kept with at least this quality score, and below this toxicity score.
QUALITY, TOXICITY = 0.3, 0.3


def drop_low_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps documents that are likely of good quality, as learned from the labelled ones."""
    model = quality.learn(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return quality.with_quality(docs, model).where(f"score >= {QUALITY}").select(*docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps documents that aren't likely toxic, as learned from the labelled ones."""
    model = toxicity.learn(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return toxicity.with_toxicity(docs, model).where(f"score < {TOXICITY}").select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Removes passages that an earlier document has, and documents of which nothing is left."""
    cleaned = repeated_lines.without_repeated_lines(docs)
    return cleaned.where("words_removed = 0 or text rlike '[^ \\t\\n\\r]'").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group that shares 80 % of its five-word shingles.

    Documents go by id and text, so one that has the id of a copy stays.
    """
    row = F.xxhash64("doc_id", "text")
    copies = near_duplicates.near_duplicates(docs.select(row.alias("doc_id"), "text")).where("not kept").select(F.col("doc_id").alias("_row"))
    return docs.withColumn("_row", row).join(copies, "_row", "left_anti").select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Packs all token pieces into sequences of at most 1024 tokens."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality classifier", drop_low_quality),
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("MinHash near-dedup", drop_near_duplicates),
    ("best-fit packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to the documents in ``folder``; each stage's result is stored before the next reads it."""
    docs = prepare(spark).read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = store(stage(spark, docs, folder), "documents")
    return STAGES[-1][1](spark, docs, folder)
