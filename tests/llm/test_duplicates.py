"""Exact copies and similar documents against brute force over rows made up here."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest

from lakeworks.llm import copies, jaccard
from lakeworks.llm.components import connected_components
from lakeworks.llm.shingles import shingle_set

SCHEMA = "doc_id long, text string, keep_id string, code string, component_id int"


def rows_with(texts):
    """Documents with extra columns whose names the operators use themselves."""
    return [(i, t, "x", None, i % 3) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def made_up():
    rng = random.Random(5)
    words = [f"w{i}" for i in range(400)]
    texts: list[str | None] = [None, "", "  \n", "one", "One", "one two", "ÉCOLE a", "école a", "ÉCOLE A"]
    for _ in range(12):
        base = rng.choices(words, k=rng.choice([6, 9, 40, 150, 600]))
        texts.append(" ".join(base))
        for _ in range(8):
            near = list(base)
            for _ in range(rng.randint(0, max(1, len(near) // 40))):
                near[rng.randrange(len(near))] = rng.choice(words)
            texts.append(" ".join(near).replace(" ", rng.choice([" ", "  ", "\n"])))
    return texts + texts[9:20]


def shingles(text):
    low = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", low)
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_exact_copies(spark, made_up):
    found = {r.doc_id: r for r in copies.exact_copies(spark.createDataFrame(rows_with(made_up), SCHEMA), salts=3).collect()}
    norm = ["".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in t or "") for t in made_up]
    for i, text in enumerate(norm):
        same = [j for j, other in enumerate(norm) if other == text]
        assert (found[i].keep_id, found[i].group_size, found[i].kept) == (max(same), len(same), i == max(same))
        assert found[i].text_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_repeated_rows_and_null_ids(spark):
    rows = [(7, "a", "", "", 0), (7, "a", "", "", 0), (None, "A", "", "", 0), (None, "b", "", "", 0)]
    docs = spark.createDataFrame(rows, SCHEMA)
    found = sorted((r.doc_id or -1, r.keep_id or -1, r.group_size, r.kept) for r in copies.exact_copies(docs).collect())
    assert found == [(-1, -1, 1, True), (-1, 7, 3, False), (7, 7, 3, True), (7, 7, 3, True)]
    kept = copies.without_copies(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or -1, r.text) for r in kept.collect()) == [(-1, "b"), (7, "a")]


def test_shingle_sets():
    for text in (None, "", "a", "A b\tc", "a b c d e f g a b c d e", "x" * 600_000 + " y z\n" + "é" * 300_000 + " 1 2 3"):
        assert len(shingle_set(text)) == len(shingles(text))
    assert set(shingle_set("A b c  d\ne F")) == set(shingle_set("a B c d e f"))


def test_similar_documents(spark, made_up):
    sets = [shingles(t) for t in made_up]
    parent = list(range(len(sets)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    links = 0
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                links += a != b
                x, y = root(i), root(j)
                parent[max(x, y)] = min(x, y)
    assert links > 50
    docs = spark.createDataFrame(rows_with(made_up), SCHEMA)
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard.near_duplicates(docs).collect()}
    assert found == {i: (len(s), root(i)) for i, s in enumerate(sets)}


def test_linked_sets_have_a_word_in_common(monkeypatch):
    rng = np.random.default_rng(6)
    common = rng.random(jaccard.COUNTERS) < 0.3
    met = 0
    for _ in range(1500):
        # Sets of all sizes that are just similar enough; some have hardly any rare shingles.
        union = np.sort(rng.integers(0, 2**64, int(2 ** rng.uniform(2.3, 11)), dtype=np.uint64))
        if rng.random() < 0.3:
            union = np.sort(np.unique(union & ~np.uint64(jaccard.COUNTERS - 1) | np.uint64(np.flatnonzero(common)[0])))
        apart = rng.permutation(len(union))[: len(union) // 5]
        cut = rng.integers(0, len(apart) + 1)
        a, b = np.delete(union, apart[:cut]), np.delete(union, apart[cut:])
        assert set(jaccard.meeting_words(a, common).tolist()) & set(jaccard.meeting_words(b, common).tolist())
        other = np.sort(rng.integers(0, 2**64, len(a), dtype=np.uint64))
        met += bool(set(jaccard.meeting_words(a, common).tolist()) & set(jaccard.meeting_words(other, common).tolist()))
    assert met < 300


def test_common_shingles_in_small_partitions(spark):
    # Each partition has one document, so none of them holds a shingle twice.
    texts = [f"all of them hold this {' '.join(f'w{i}x{n}' for n in range(20))}" for i in range(40)]
    docs = spark.createDataFrame(spark.sparkContext.parallelize([(t,) for t in texts], 40), "text string")
    common = jaccard.common_shingles(docs, sum(len(shingle_set(t)) for t in texts))
    assert np.flatnonzero(common).tolist() == jaccard._counter(shingle_set("all of them hold this")).tolist()


def test_large_families_meet(spark, monkeypatch):
    # Tasks that gather little have many words that more than a few sets share.
    monkeypatch.setattr(jaccard, "GATHERED", 2000)
    rng = random.Random(7)
    passage = [f"p{i}" for i in range(60)]
    texts = [" ".join(passage + rng.choices(["x", "y", "z", *map(str, range(500))], k=70)) for _ in range(60)]
    base = [f"w{i}" for i in range(200)]
    for i in range(120):
        changed = list(base)
        changed[i] = changed[(i * 7) % 200] = f"n{i}"
        texts.append(" ".join(changed))
    found = {r.doc_id: r.component_id for r in jaccard.near_duplicates(spark.createDataFrame(rows_with(texts), SCHEMA)).collect()}
    assert found == {i: min(i, 60) for i in range(180)}


def test_similar_texts_with_odd_ids(spark):
    text = " ".join(f"w{i}" for i in range(100))
    near, other = text + " end", " ".join(f"o{i}" for i in range(50))
    # Ids 1 and 5 are linked only through a text without an id; id 5 also stands on another text.
    steps = [" ".join([f"w{i}" for i in range(100)] + [f"e{i}" for i in range(n)]) for n in (0, 20, 40)]
    rows = [(1, steps[0]), (None, steps[1]), (5, steps[2]), (5, other), (None, other + " x"), (None, None), (8, near)]
    docs = spark.createDataFrame([(i, t, "", "", 0) for i, t in rows], SCHEMA)
    found = sorted(((r.doc_id or 0, r.n_shingles, r.component_id) for r in jaccard.near_duplicates(docs).collect()), key=str)
    assert found == sorted([(1, 96, 1), (0, 116, 1), (5, 136, 1), (5, 46, 5), (0, 47, 5), (0, 0, None), (8, 97, 1)], key=str)
    assert sorted(((r.doc_id or 0, r.text) for r in jaccard.without_near_duplicates(docs).collect()), key=str) == [(0, None), (1, steps[0]), (5, other)]


def test_no_documents(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert copies.exact_copies(empty).count() == 0
    assert jaccard.near_duplicates(empty).count() == 0


def test_components(spark):
    chain = [(i, i + 1) for i in range(40)] + [(100, 99), (99, 100), (7, 7), (None, 3)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(41)} | {99: 99, 100: 99}
