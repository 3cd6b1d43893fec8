"""The operators applied to the tables of one folder, with their usual parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultflow.llm import bpe, language, neighbours, packing, pages, quality, toxicity
from vaultflow.llm.lexical_search import rank_documents
from vaultflow.llm.near_duplicates import near_duplicate_groups
from vaultflow.llm.rank_bpe import rank_round_trip_digests
from vaultflow.llm.repeats import remove_repeats
from vaultflow.llm.token_alignment import summarize_alignment
from vaultflow.llm.training import in_fold


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def tokenizer_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    return bpe.round_trip_digests(documents(spark, folder))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every document lies in the training sequences."""
    return packing.pack_documents(documents(spark, folder))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity, learned from four fifths of the labelled rows.

    ``held_out`` marks the other fifth, on which the scores can be judged.
    """
    docs, labels = documents(spark, folder), spark.read.parquet(f"{folder}/labels.parquet")
    model = toxicity.train_toxicity(docs, labels.filter(~in_fold("doc_id", 5, 0)))
    return (toxicity.score_toxicity(docs, model)
            .select("doc_id", in_fold("doc_id", 5, 0).alias("held_out"), "score", "predicted"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's language, learned from two thirds of the rows; ``held_out`` marks the others.

    Every text with a letter gets the nearest language, however far away it is.
    """
    docs = documents(spark, folder)
    model = language.train_language(docs.filter(~in_fold("doc_id", 3, 1)))
    return (language.identify_language(docs, model, max_distance=1.0)
            .select("doc_id", in_fold("doc_id", 3, 1).alias("held_out"), "lang_pred", "score"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality, learned from two thirds of the labelled rows; ``held_out`` marks the others."""
    labels = spark.read.parquet(f"{folder}/labels.parquet").filter(~in_fold("doc_id", 3, 1))
    return (quality.quality_scores(documents(spark, folder), labels)
            .select("doc_id", in_fold("doc_id", 3, 1).alias("held_out"), "score", "predicted"))


def vector_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one, searched among all."""
    rows = spark.read.parquet(f"{folder}/embeddings.parquet")
    return neighbours.nearest_neighbours(rows, F.col("vec_id") % 100 == 0)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return pages.extract_main_text(spark.read.parquet(f"{folder}/pages.parquet"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's group of near copies, and the one that stays of each."""
    return near_duplicate_groups(documents(spark, folder))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages that occur elsewhere too."""
    return remove_repeats(documents(spark, folder)).drop("kept")


def ranked_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids in the multilingual vocabulary, and of the bytes decoded from them."""
    return rank_round_trip_digests(documents(spark, folder))


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty best documents for every benchmark item, searched among all."""
    return rank_documents(documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))


def tokenizer_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of the byte-level and the piece tokenizer lie on each other in every document."""
    return summarize_alignment(documents(spark, folder))
