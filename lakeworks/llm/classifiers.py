"""Quality and toxicity scores of documents, from subword embedding classifiers.

Both are fitted on labelled rows and then applied to every whole text. Only the
text is an input of a score. Each row of the input gives one row; null and empty
texts have no words, so they get the score that the bias alone gives. Labels
that are null or neither 0 nor 1 are left out of training, and an id labelled
more than once counts once, with its largest label.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeworks.llm.embeddings import Classifier, Features, return_free_memory, score_column, train
from lakeworks.sources.tables import read_table

# At most so many labelled documents of class 0 and of class 1 are read for training.
TRAINING_ROWS = (3000, 1500)

# A missed toxic document counts as so many clean ones that are taken for toxic.
MISSED_TOXIC = 4.0

QUALITY_FEATURES = Features(prose=False)
TOXICITY_FEATURES = Features(prose=True, shortest=3)
# A few words decide among hundreds: they need large steps, and rare pieces must not be learned by heart.
TOXICITY_TRAINING = {"rate": 1.0, "rare": 1 / 60}


def remainder(doc_id: Column, parts: int) -> Column:
    """Fold of a document: crc32 of its id as text, modulo ``parts``; -1 for a null id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % parts, F.lit(-1))


def fit(
    docs: DataFrame,
    labels: DataFrame,
    target: str,
    features: Features,
    usable: Column,
    rows: tuple[int, int] = TRAINING_ROWS,
    missed: float = 1.0,
    training: Mapping[str, float] | None = None,
) -> Classifier:
    """Train on a bounded sample of labelled documents.

    ``usable`` is a condition on ``doc_id`` that training rows must meet. The
    sample is the same in every run: the first ids by hash, in each class.
    ``missed`` is what a missed document of class 1 costs, in documents of
    class 0 that are taken for class 1; scores lean towards 1 by as much.
    ``training`` are settings of ``train``.
    """
    known = (
        labels.select("doc_id", F.col(target).cast("int").alias("label"))
        .where(F.col("label").isin(0, 1) & usable)
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
    )
    sizes = {r.label: r["count"] for r in known.groupBy("label").count().collect()}
    chosen = [known.where(F.col("label") == c).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows[c]) for c in (0, 1)]
    sample = F.broadcast(chosen[0].unionByName(chosen[1]))
    texts = docs.select("doc_id", "text").join(sample, "doc_id").select("doc_id", "text", "label").collect()
    texts.sort(key=lambda r: (r.doc_id, r.text or ""))
    weighed = missed * sizes.get(1, 0)
    share = weighed / ((weighed + sizes.get(0, 0)) or 1)
    model = train([r.text for r in texts], [r.label for r in texts], features, share if 0 < share < 1 else None, **(training or {}))
    del texts
    return_free_memory()
    return model


def _scores(spark: SparkSession, folder: str, target: str, features: Features, parts: int, held: int, **how) -> DataFrame:
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    labels = read_table(spark, folder, "labels")
    model = fit(docs, labels, target, features, remainder(F.col("doc_id"), parts) != held, **how)
    scored = docs.select(
        "doc_id", (remainder(F.col("doc_id"), parts) == held).alias("held_out"), score_column(model, F.col("text")).alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is of high quality (doc_id, held_out, score, predicted).

    Documents whose id has crc32 modulo 3 of 1 are held out of training.
    """
    return _scores(spark, folder, "quality", QUALITY_FEATURES, 3, 1)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is toxic (doc_id, held_out, score, predicted).

    Documents whose id has crc32 modulo 5 of 0 are held out of training.
    """
    return _scores(spark, folder, "toxic", TOXICITY_FEATURES, 5, 0, missed=MISSED_TOXIC, training=TOXICITY_TRAINING)


def without_toxic(docs: DataFrame, train_docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that the toxicity classifier accepts, with all their columns."""
    model = fit(train_docs, labels, "toxic", TOXICITY_FEATURES, remainder(F.col("doc_id"), 5) != 0, missed=MISSED_TOXIC, training=TOXICITY_TRAINING)
    return docs.where(score_column(model, docs["text"]) < 0.5)
