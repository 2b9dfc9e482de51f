"""Multinomial naive Bayes, stored as DataFrames so words and topics need not fit in memory."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, ln, log1p

from textmatrix.cluster.scratch import materialize, write_table
from textmatrix.operators.grouping import grand_total, sum_by_key, top_k
from textmatrix.operators.joins import attach, salted_join
from textmatrix.operators.text.counts import word_counts

# Pseudocount added to each word, split across topics in proportion to their total word counts.
SMOOTHING = 10.0


class Classifier(NamedTuple):
    """A topic's score is its ``log_prior`` plus the ``weight`` of each word occurrence."""

    weights: DataFrame  # (word, topic, weight); missing pairs have weight 0
    priors: DataFrame  # (topic, log_prior)

    def save(self, path: str) -> "Classifier":
        """Write the model's tables under ``path`` and return the stored model."""
        tables = self._asdict().items()
        return Classifier(
            *(write_table(table, f"{path}/{name}") for name, table in tables)
        )

    @staticmethod
    def load(spark: SparkSession, path: str) -> "Classifier":
        """Load the model saved under ``path``."""
        return Classifier(
            *(spark.read.parquet(f"{path}/{name}") for name in Classifier._fields)
        )


def train_classifier(files: DataFrame) -> Classifier:
    """Train a classifier on the ``text`` and non-null ``topic`` of each file.

    With this smoothing, a word is equally likely under all topics in which it was never observed.
    The model therefore only stores rows for observed (word, topic) pairs.
    """
    counts = materialize(word_counts(files, by=["topic"]))
    topic_sizes = materialize(counts.groupBy("topic").agg(F.sum("cnt").alias("size")))
    pseudocount = SMOOTHING * col("size") / grand_total(topic_sizes, "sum(size)")
    weights = attach(counts, topic_sizes, ["topic"]).select(
        "word", "topic", log1p(col("cnt") / pseudocount).alias("weight")
    )
    return Classifier(
        weights, files.groupBy("topic").agg(ln(count("*")).alias("log_prior"))
    )


def classify(model: Classifier, files: DataFrame) -> DataFrame:
    """Return ``(file_id, predicted)`` for each file with words; null if the model has no topics."""
    counts = materialize(word_counts(files, by=["file_id"]))
    word_scores = salted_join(counts, model.weights, ["word"]).selectExpr(
        "file_id", "topic", "cnt * weight AS score"
    )
    # Among topics that share no words with a file, only the one with the highest prior can win.
    majority_topic = grand_total(
        model.priors, "min_by(topic, struct(-log_prior, topic))"
    )
    fallback = counts.select("file_id", majority_topic, lit(0.0))
    scores = sum_by_key(word_scores.union(fallback), ["file_id", "topic"], "score")
    order = [expr("score + log_prior").desc(), "topic"]
    top_topics = top_k(
        attach(scores, model.priors, ["topic"], "left"), 1, ["file_id"], order
    )
    return top_topics.selectExpr("file_id", "topic AS predicted")
