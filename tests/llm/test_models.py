"""Held-out accuracy of the classifiers, and their results for odd rows."""

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from conftest import data_dir
from sample_texts import ODD_TEXTS, prose, table
from vaultflow.llm import queries
from vaultflow.llm.language import BLOCK_ROWS, identify_language, train_language, trigram_counts
from vaultflow.llm.quality import drop_poor, isotonic, quality_scores, text_statistics
from vaultflow.llm.toxicity import ToxicityModel, Windows, drop_toxic, score_toxicity, train_toxicity, window_counts


def held_out(scores, labels, label):
    return scores.filter("held_out").join(labels.select("doc_id", F.col(label).alias("truth")).filter("truth IS NOT NULL"), "doc_id").toPandas()


def ranked_right(rows):
    """Chance that a row of label 1 scores above one of label 0."""
    ranks = rows["score"].rank()
    good = rows["truth"] == 1
    return (ranks[good].sum() - good.sum() * (good.sum() + 1) / 2) / (good.sum() * (~good).sum())


def test_toxicity_and_quality(spark):
    folder = data_dir("sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    toxic = held_out(queries.toxicity_scores(spark, folder), labels, "toxic")
    assert ranked_right(toxic) > 0.85 and (toxic["predicted"] == toxic["truth"]).mean() > 0.95
    good = held_out(queries.quality_scores(spark, folder), labels, "quality")
    assert ranked_right(good) > 0.95 and (good["predicted"] == good["truth"]).mean() > 0.95


def test_equal_texts_have_equal_statistics():
    """Whatever stands before them: words, signs and single bytes don't repeat across texts."""
    for text in ("foo", "## two\n\n", "a a b", ""):
        for others in (["foo"], ["##", None], ["x a", "\n"], ["", "b"]):
            rows = text_statistics(pa.array([text, *others, text, text]))
            assert (rows[[0, -2, -1]] == text_statistics(pa.array([text]))).all()


def test_languages(spark):
    folder = data_dir("sf0.01")
    truth = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang").filter("lang IS NOT NULL")
    rows = queries.document_languages(spark, folder).filter("held_out").join(truth, "doc_id").toPandas()
    assert (rows["lang_pred"] == rows["lang"]).mean() > 0.95


def test_a_rare_language_is_learned(spark):
    rows = [(k, prose(k, 30), "en") for k in range(1000)] + [(2000 + k, f"жук {'лес река поле ' * (k + 1)}", "ru") for k in range(3)]
    model = train_language(spark.createDataFrame(rows, "doc_id long, text string, lang string"), 50)
    assert model.languages == ("en", "ru")


def test_texts_in_no_known_language_are_rejected(spark):
    known = [(k, prose(k, 30), "en") for k in range(400)]
    strange = [(1000, "жук лес река поле " * 5, None), (1001, "zqx xqz qzx " * 9, None), (1002, "42", None)]
    docs = spark.createDataFrame(known + strange, "doc_id long, text string, lang string")
    model = train_language(docs)
    found = {r["doc_id"]: r["lang_pred"] for r in identify_language(docs, model).collect()}
    assert [found.pop(k) for k in (1000, 1001, 1002)] == ["und"] * 3 and list(found.values()).count("und") <= 4
    everything = {r["doc_id"]: r["lang_pred"] for r in identify_language(docs, model, max_distance=1.0).collect()}
    assert [k for k, lang in everything.items() if lang == "und"] == [1002]


def test_many_short_texts_are_counted_in_small_blocks():
    texts = [chr(97 + k % 26) + "b" for k in range(3 * BLOCK_ROWS + 5)]
    blocks = list(trigram_counts(pa.array(texts)))
    assert [len(b) for b in blocks] == [BLOCK_ROWS] * 3 + [5] and (np.concatenate(blocks).sum(1) == 2).all()
    assert (np.concatenate(blocks)[26:] == np.concatenate(blocks)[:-26]).all()


def test_toxic_words_anywhere_in_a_text():
    # made-up words stand for toxic ones
    windows = Windows(ToxicityModel(("grobwu", "坏坏词"), ("the", "and")))
    texts = ["a grobwust", 'so "grobwust"', "(grobwust)", "half-grobwust", "obergrobwustig", "今天天气很好我们去公园坏坏词然后回家吃饭", "gro-bwust", "overgrown wusts", "", None]
    hits, total = window_counts(pa.array(texts), windows)
    assert hits.tolist() == [1, 1, 1, 1, 1, 1, 0, 0, 0, 0] and total.tolist() == [2, 2, 1, 2, 2, 3, 1 + 1, 2, 0, 0]


def test_odd_rows(spark):
    docs = table(spark, ODD_TEXTS)
    labels = spark.createDataFrame([(4, 1, 0), (4, 1, 0), (7, 0, 1), (8, None, None), (None, 1, 1), (99, 1, 1)], "doc_id long, quality int, toxic int")
    for known in (labels, labels.limit(0)):
        model = train_toxicity(docs, known)
        for rows in (score_toxicity(docs, model), quality_scores(docs, known)):
            found = rows.toPandas()
            assert len(found) == len(ODD_TEXTS) and found["score"].between(0, 1).all()
            assert (found["predicted"] == (found["score"] >= 0.5)).all()
        assert drop_toxic(docs, model).columns == docs.columns
    language = identify_language(docs, train_language(docs)).toPandas()
    unknown = {str(i) for i, t in ODD_TEXTS if not any(c.isalpha() for c in t or "")}
    assert set(language[language["lang_pred"] == "und"]["doc_id"].map(lambda x: str(int(x)))) == unknown
    assert (identify_language(docs, train_language(docs.limit(0))).toPandas()["lang_pred"] == "und").all()
    assert score_toxicity(docs.limit(0), model).count() == quality_scores(docs.limit(0), labels).count() == 0


def test_without_labels_nothing_goes(spark):
    from vaultflow.llm.quality import document_statistics, train_quality

    docs = table(spark, ODD_TEXTS)
    nothing = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert drop_poor(docs, train_quality(document_statistics(docs), nothing)).count() == len(ODD_TEXTS)
    assert drop_toxic(docs, train_toxicity(docs, nothing)).count() == len(ODD_TEXTS)


def test_isotonic_fit_rises():
    fitted = isotonic(np.array([1.0, 0, 2, 1, 5]), np.array([2.0, 2, 4, 4, 5]))
    assert fitted.tolist() == [0.25, 0.25, 0.375, 0.375, 1.0]
