"""The whole corpus job on documents made up for the test, step by step."""

from __future__ import annotations

import os
import random

import pytest

import corpus_pipeline


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    rng = random.Random(4)

    def prose(size=60):
        return " ".join("".join(rng.choices(["ta", "mi", "ro", "ne", "sul", "ka"], k=3)) for _ in range(size))

    passage = prose(20)
    rows, labels = [], []
    for i in range(800):
        toxic = i % 8 == 0
        words = prose().split()
        for _ in range(4 * toxic):
            words.insert(rng.randrange(60), "grobble")
        rows.append((i, " ".join(words)))
        labels.append((i, 1, int(toxic)))
    clean = prose(100)
    rows += [(1000, clean), (1001, clean.upper()), (1002, clean + " end"), (1003, f"{prose(30)} {passage} {prose(30)}"), (1004, None), (1005, ""), (1006, prose(3))]
    out = str(tmp_path_factory.mktemp("corpus"))
    docs = spark.createDataFrame([(i, text, "xx", None, 0) for i, text in rows], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{out}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{out}/labels.parquet")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{out}/benchmark.parquet")
    return out


def test_each_stage_drops_its_own(spark, folder, tmp_path):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, kept = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, folder).write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        kept[name] = {r.doc_id for r in docs.select("doc_id").collect()}
        assert docs.columns == columns or name == "token ids"
    toxic = set(range(0, 800, 8))
    left = kept["toxicity"]
    assert len(left & toxic) <= 5 and len(left - toxic) >= 0.98 * 707
    assert left - kept["exact copies"] == {1000, 1004}
    assert kept["exact copies"] - kept["near copies"] == {1002}
    assert kept["near copies"] - kept["benchmark leaks"] == {1003}
    assert kept["token ids"] == kept["benchmark leaks"]


def test_the_whole_job(spark, folder):
    found = {r.doc_id: r.n_tokens for r in corpus_pipeline.run(spark, folder).collect()}
    assert found[1005] == 0 and found[1001] > 100 and 1003 not in found
