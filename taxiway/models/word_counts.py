"""Naive Bayes text classification on word presence, so repeated words add no extra weight.

The model is a table of ``word``, ``label`` and ``count``, and texts are scored by joining their
words to it. Only per-label totals are collected to the driver, so the vocabulary can be any size.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_min,
    col,
    explode,
    lit,
    log,
    lower,
    regexp_extract_all,
    sha2,
    struct,
    unhex,
    when,
)

from taxiway.operators.joins import skew_join
from taxiway.sources import folders

# Additive smoothing for every (word, label) count. A much larger value would dominate the counts
# of rare labels.
SMOOTHING = 0.1

# Sentinel token appended to every text, so its count is the number of examples per label.
_ALL_TEXTS_TOKEN = "*"


@dataclass(frozen=True)
class WordCountClassifier:
    """A classifier that predicts one of a few labels from the column named by ``text``."""

    name: str
    text: str

    def train(self, df: DataFrame, label: Column, work_dir: str) -> DataFrame:
        """Save per-label word counts as the next version under ``work_dir`` and return them."""
        words = df.select(explode(self._words()).alias("word"), label.alias("label"))
        versions = folders.list_children(df.sparkSession, f"{work_dir}/{self.name}")
        model_path = (
            f"{work_dir}/{self.name}/{int(versions[-1]) + 1 if versions else 1:06d}"
        )
        folders.write_new(
            words.groupBy("word", "label").count(), f"{model_path}/counts"
        )
        folders.mark_complete(df.sparkSession, model_path)
        return _read_counts(df.sparkSession, model_path)

    def load(self, spark: SparkSession, work_dir: str) -> DataFrame:
        """Load the latest complete version of the counts saved by ``train``."""
        root = f"{work_dir}/{self.name}"
        for version in reversed(folders.list_children(spark, root)):
            if folders.is_complete(spark, f"{root}/{version}"):
                return _read_counts(spark, f"{root}/{version}")
        raise FileNotFoundError(f"no saved model in {root}")

    def score(self, counts: DataFrame, df: DataFrame, output_col: str) -> DataFrame:
        """Add the most likely label as ``output_col``, or null if the model is empty.

        Out-of-vocabulary words are ignored, and ties go to the first label in code point order.
        """
        num_examples = F.sum(when(col("word") == _ALL_TEXTS_TOKEN, col("count"))).alias(
            "examples"
        )
        label_totals = (
            counts.groupBy("label")
            .agg(F.sum("count").alias("words"), num_examples)
            .collect()
        )
        if not label_totals:
            return df.withColumn(output_col, lit(None).cast("string"))
        vocab_size = counts.select("word").distinct().count()
        totals_by_column = {
            f"weight_{i}": totals for i, totals in enumerate(label_totals)
        }

        def word_log_likelihood(totals: Row) -> Column:
            """Return the log-likelihood as a decimal, so sums do not depend on row order."""
            count = F.sum(when(col("label") == totals.label, col("count")).otherwise(0))
            likelihood = (count + SMOOTHING) / (totals.words + SMOOTHING * vocab_size)
            return log(likelihood).cast("decimal(18, 14)")

        def label_cost(name: str, totals: Row) -> Column:
            log_posterior = F.sum(name).cast("double") + math.log(
                totals.examples + SMOOTHING
            )
            return struct(
                (-log_posterior).alias("cost"), lit(totals.label).alias("label")
            )

        weights = counts.groupBy("word").agg(
            *(
                word_log_likelihood(totals).alias(name)
                for name, totals in totals_by_column.items()
            )
        )
        keyed_df = df.withColumn("_text_key", unhex(sha2(self.text, 256)))
        texts = keyed_df.select("_text_key", self.text).distinct()
        words = texts.select("_text_key", explode(self._words()).alias("word"))
        best_label = array_min(
            array(*(label_cost(*entry) for entry in totals_by_column.items()))
        )["label"]
        predictions = (
            skew_join(words, weights, "word")
            .groupBy("_text_key")
            .agg(best_label.alias(output_col))
        )
        return skew_join(keyed_df, predictions, "_text_key", "left").drop("_text_key")

    def _words(self) -> Column:
        words = regexp_extract_all(lower(self.text), lit(r"[\p{L}\p{M}]+"), 0)
        return array_append(array_distinct(words), _ALL_TEXTS_TOKEN)


def _read_counts(spark: SparkSession, model_path: str) -> DataFrame:
    return spark.read.schema("word string, label string, count long").parquet(
        f"{model_path}/counts"
    )
