"""Language shares on held-out and mixed texts; the languages are made up for the test."""

from __future__ import annotations

import random

import numpy as np
import pytest

from lakeworks.llm import languages
from lakeworks.llm.languages import grams, learn, predict

SYLLABLES = {"aa": ["ka", "lo", "mi", "tu", "en", "ß"], "bb": ["sch", "und", "er", "ö", "lo", "ig"], "cc": ["привет", "ко", "да", "ни", "та"]}
SCHEMA = "doc_id long, text string, lang string, score string, languages int"


def prose(rng, lang, words):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(words)).capitalize() + "."


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    rows = [(i, prose(rng, lang, rng.randint(5, 60)), lang, None, i) for i, lang in enumerate(list(SYLLABLES) * 30)]
    return learn(spark.createDataFrame([*rows, (-1, None, "aa", None, 0), (-2, "lone text", None, None, 0)], SCHEMA))


def test_held_out_texts(spark, model):
    assert model.names == ["aa", "bb", "cc"]
    rng = random.Random(2)
    rows = [(i, prose(rng, lang, rng.randint(3, 300)), lang, "x", i) for i, lang in enumerate(list(SYLLABLES) * 40)]
    found = predict(spark.createDataFrame(rows, SCHEMA), model).collect()
    assert len(found) == 120
    assert all(r.lang_pred == r.lang and len(r.languages) == 1 and r.score == 1.0 for r in found)


def test_mixed_texts_have_their_shares(model):
    rng = random.Random(3)
    for _ in range(20):
        one, two = rng.sample(list(SYLLABLES), 2)
        first, second = prose(rng, one, 120), prose(rng, two, 60)
        size = len(first.encode()) / len((first + second).encode())
        shares = model.languages(f"{first} {second}")
        assert set(shares) == {one, two}
        assert shares[one] == pytest.approx(size, abs=0.12)
        assert sum(shares.values()) == pytest.approx(1)


def test_odd_rows(spark, model):
    texts = [None, "", " \n", "12 + 7 = 19 ²", "²", "x", "漢字", "KALO", "KALO"]
    found = predict(spark.createDataFrame([(i, t, None, None, None) for i, t in enumerate(texts)], SCHEMA), model)
    assert found.columns == ["doc_id", "text", "lang", "score", "languages", "lang_pred"]
    rows = sorted(found.collect())
    assert [r.lang_pred for r in rows[:5]] == ["und"] * 5 and {r.score for r in rows[:5]} == {0.0}
    assert all(r.lang_pred in model.names and 0 < r.score <= 1 for r in rows[5:])
    nothing = learn(spark.createDataFrame([], SCHEMA))
    assert [r.lang_pred for r in predict(spark.createDataFrame([(1, "kalo", "aa", "", 0)], SCHEMA), nothing).collect()] == ["und"]


def test_long_texts_count_in_parts(monkeypatch):
    text = prose(random.Random(4), "cc", 5000)
    whole = grams(text)
    monkeypatch.setattr(languages, "PART", 997)
    parts = grams(text)
    assert np.array_equal(whole[0], parts[0]) and np.array_equal(whole[1], parts[1])
