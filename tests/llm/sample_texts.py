"""Made-up documents for the tests of this folder."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row string, score double, doc string"


def table(spark, texts):
    """Documents as (doc_id, text) pairs, with further columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "aa", "web", len(t or ""), "r", 0.5, "d") for i, t in texts], SCHEMA)


def prose(seed, words, vocabulary=4000):
    """Made-up words for the tests."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary):04d}" for _ in range(words))


COPY, LONG_TEXT = prose(1, 120), prose(2, 60_000)
# null and empty texts, white space, repeated rows and ids, a null id, one very long text and signs beyond ASCII
ODD_TEXTS = [(1, None), (2, ""), (3, " \t\n"), (4, COPY), (4, COPY), (5, COPY), (6, COPY.upper()), (7, LONG_TEXT), (8, "one two"), (9, "One  Two"),
             (10, "žluťoučký kůň 漢字 🙂🙂 ﬁn x\r\n  y"), (11, "a" * 3000), (None, COPY), (12, LONG_TEXT[5000:5450] + " end"),
             (12, "another text of the same id"), (13, COPY + " " + prose(3, 20))]
