import random

import numpy as np
from pyspark.sql import functions as F

from tests.llm.odd_rows import SCHEMA, documents, empty, texts
from vitrina.llm import language_id
from vitrina.llm.language_id import calibrate, fit_languages, identify_language, subwords
from vitrina.llm.quality_classifier import held_out


def corpus(spark, n):
    """Made-up texts in two languages that differ in their endings, and one label that is rare."""
    rng = random.Random(3)
    stem = lambda: "".join(rng.choice("bcdfglmnprst") + rng.choice("aeiou") for _ in range(rng.randint(1, 3)))
    ends = {"aa": ["ing", "ed", "ly"], "bb": ["ión", "os", "ez"], "rare": ["жий", "щук"]}
    rows = []
    for i in range(n):
        lang = "rare" if i % 50 == 0 else "aa" if i % 3 else "bb"
        rows.append((i, " ".join(stem() + rng.choice(ends[lang]) for _ in range(rng.randint(3, 60))), lang, "s", None, "k", "s", "y"))
    return spark.createDataFrame(rows, SCHEMA)


def test_subwords_by_brute_force():
    for text in [t or "" for t in texts()] + ["Ab c-déf", "ß İx"]:
        words = "".join(c if c.isalpha() else " " for c in text.lower()).split()
        runs = [w for word in words for size in range(1, 5)
                for w in (f" {word} "[i:i + size] for i in range(len(word) + 3 - size)) if w != " "]
        assert len(subwords(text)) == len(runs)
        each = sorted(int(p) for run in runs for p in [_place_of(run)])
        assert sorted(subwords(text).tolist()) == each


def _place_of(run):
    code = ord(run[0])
    for c in run[1:]:
        code = (code * 0x01000193 + ord(c)) % 2 ** 32
    return (code * 0x9E3779B1 % 2 ** 32) >> 16


def test_long_texts_are_read_whole(monkeypatch):
    whole = subwords("abc " * 50)
    monkeypatch.setattr(language_id, "SLICE", 40)  # cuts between words, so nothing changes
    assert sorted(subwords("abc " * 50)) == sorted(whole)


def test_held_out_languages_are_told_apart(spark):
    docs = corpus(spark, 900)
    model = fit_languages(docs)
    assert model.languages == ("aa", "bb", "rare")
    found = docs.select("lang", identify_language(F.col("text"), model).alias("f"), held_out(F.col("doc_id")).alias("h")).where("h")
    right, rows = found.agg(F.avg((F.col("lang") == F.col("f.lang")).cast("int")), F.count("*")).first()
    assert rows > 200 and right > 0.97
    assert found.where("f.score < 0 or f.score > 1 or f.score is null").count() == 0


def test_texts_without_letters_have_no_language(spark):
    model = fit_languages(corpus(spark, 200))
    found = documents(spark).select("text", identify_language(F.col("text"), model).alias("f")).collect()
    for row in found:
        letters = any(c.isalpha() for c in row["text"] or "")
        assert (row["f"]["lang"] == "und") == (not letters)
        assert letters or (row["f"]["score"] == 0 and not row["f"]["reliable"])


def test_tables_without_labels(spark):
    for docs in (empty(spark), documents(spark).withColumn("lang", F.lit(None).cast("string"))):
        model = fit_languages(docs)
        assert model.languages == ()
        assert documents(spark).select(identify_language(F.col("text"), model).alias("f")).where("f.lang != 'und'").count() == 0


def test_cutoff_keeps_errors_rare():
    rng = np.random.default_rng(1)
    truth = rng.integers(0, 3, 3000)
    strength = rng.uniform(0, 4, 3000)
    logits = rng.normal(size=(3000, 3))
    logits[np.arange(3000), truth] += strength
    factor, cutoff = calibrate(logits, truth, 0.02)
    chances = np.exp(logits * factor) / np.exp(logits * factor).sum(axis=1, keepdims=True)
    sure = chances.max(axis=1) >= cutoff
    assert 0.5 <= factor <= 2 and sure.sum() > 300 and (chances.argmax(axis=1) != truth)[sure].mean() <= 0.02
    assert calibrate(np.zeros((0, 3)), np.zeros(0, int), 0.02) == (1.0, 1.0)
