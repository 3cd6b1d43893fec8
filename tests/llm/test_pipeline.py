"""Every pipeline stage on odd rows: nulls, repeated rows, an empty table and columns named like the operators' own."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from sample_texts import ODD_TEXTS, table

NAMES = ("kept", "spans", "n_bytes", "document", "component", "tokens", "label", "text_row", "held_out", "predicted")


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame([(4, 1, 0), (7, 0, 1), (8, None, None), (None, 1, 1)], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
@pytest.mark.parametrize("texts", [ODD_TEXTS, []])
def test_stages_keep_columns_and_rows(spark, folder, name, stage, texts):
    docs = table(spark, texts).select("*", *[F.lit("x").alias(c) for c in NAMES])
    found = stage(spark, docs, folder)
    rows = found.collect()
    if name == "packing":
        assert {r.doc_id for r in rows} == {i for i, _ in texts}
    else:
        assert found.columns == docs.columns and len(rows) <= len(texts) and all(r.spans == "x" for r in rows)
    if name == "repeats":
        assert len(rows) == len(texts) and all(r.n_chars == len(r.text) for r in rows)
