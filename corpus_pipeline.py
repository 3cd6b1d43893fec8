"""From raw documents to packed training sequences, one written table after another.

Toxic and poor documents go, one document of each group of near copies stays,
passages that occur in several places are cut out, and what is left is packed
into sequences. All stages but the last keep the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultflow.llm import near_duplicates, packing, quality, repeats, toxicity
from vaultflow.session import WorkFolder


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity classifier, trained on the labelled ones, lets pass."""
    return toxicity.drop_toxic(docs, toxicity.train_toxicity(docs, spark.read.parquet(f"{folder}/labels.parquet")))


def drop_poor(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier, trained on the labelled ones, lets pass."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    statistics = WorkFolder(spark, "quality").keep(quality.document_statistics(docs), "statistics")
    return quality.drop_poor(docs, quality.train_quality(statistics, labels))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies."""
    return near_duplicates.drop_near_duplicates(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the passages that occur in more than one place."""
    others = [c for c in docs.columns if c not in ("text", "n_chars")]
    found = repeats.remove_repeats(docs.select("doc_id", "text", F.struct(*others).alias("document")), ("document",))
    new = {"text": F.col("kept"), "n_chars": F.length("kept").cast("long")}
    return found.select(*[(new[c] if c in new else F.col("document").getField(c)).alias(c) for c in docs.columns])


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The place of every document's tokens in the training sequences."""
    return packing.pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_poor),
    ("near_duplicates", drop_near_duplicates),
    ("repeats", cut_repeats),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents, each on what the one before it has written."""
    work = WorkFolder(spark, "corpus")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = work.keep(stage(spark, docs, folder), name)
    return docs
