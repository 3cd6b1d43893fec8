"""Labelled rows for the classifiers that are trained here."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HASH_RANGE = 1 << 20


def in_fold(doc_id: str, folds: int, fold: int) -> Column:
    """Whether crc32 of the id's text falls in this fold; null ids fall in none."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % folds == fold, F.lit(False))


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, per_class: int) -> DataFrame:
    """(doc_id, text, label) of about ``per_class`` rows of each class at most.

    The same rows are taken on every run, by a hash of doc_id. The chosen ids
    are few whatever the size of the tables, so they go to the documents by
    broadcast and no text is shuffled. Repeated or null labels count once or
    not at all.
    """
    known = (labels.filter(F.col(label).isNotNull() & F.col("doc_id").isNotNull())
             .groupBy("doc_id").agg(F.max(label).cast("int").alias("label")))
    sizes = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    share = F.lit(0.0)
    for value, count in sizes.items():
        share = F.when(F.col("label") == value, min(1.0, per_class / count)).otherwise(share)
    chosen = known.filter(F.pmod(F.xxhash64("doc_id"), F.lit(HASH_RANGE)) < share * HASH_RANGE)
    return (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
            .join(F.broadcast(chosen), "doc_id"))
