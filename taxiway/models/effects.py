"""Probability models with high-cardinality categorical features, such as aircraft registration.

A base model is trained on the low-cardinality features. Then, for each high-cardinality feature in
turn, every category gets a log-odds offset fitted to the remaining residuals: one Newton step,
with the same prior as a coefficient. These effects are stored as tables and applied with joins, so
the categories are never collected to the driver.
"""

from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, greatest, least, lit, zeroifnull

from taxiway.models.predictor import (
    PRIOR_PRECISION,
    Predictor,
    get_latest_version_path,
    get_next_version_path,
)
from taxiway.operators.joins import skew_join
from taxiway.sources import folders
from taxiway.sources.scratch import Staged

# Clip effects, because a single Newton step overshoots when the base model's error is large.
MAX_EFFECT = 3.0


class EffectsModel(NamedTuple):
    """A fitted base model and, for each feature, a table of its categories and their ``effect``."""

    base: PipelineModel
    effects: dict[str, DataFrame]


@dataclass(frozen=True)
class PredictorWithEffects:
    """A probability predictor adjusted by per-category effects. Unseen categories are ignored."""

    base: Predictor
    labels: Callable[[], dict[str, Column]]

    def train(self, df: DataFrame, label: Column, work_dir: str) -> EffectsModel:
        """Fit a model and save it as the next version under ``work_dir``."""
        spark, features = df.sparkSession, self.labels()
        model_path = get_next_version_path(spark, f"{work_dir}/{self.base.name}")
        base_model = self.base.train(df, label, model_path)
        effects = {}
        scored = self.base.score(base_model, df, "chance").withColumns(
            {**features, "label": label}
        )
        prob = col("chance")
        newton_step = F.sum(col("label") - prob) / (
            F.sum(prob * (1 - prob)) + PRIOR_PRECISION
        )
        effect = greatest(least(newton_step, lit(MAX_EFFECT)), lit(-MAX_EFFECT)).alias(
            "effect"
        )
        with Staged(scored.select(*features, "label", "chance")) as examples:
            for feature in features:
                effects_df = examples.groupBy(feature).agg(effect)
                effects[feature] = folders.save_result(
                    effects_df, f"{model_path}/{feature}"
                )
                examples = _apply_effects(examples, "chance", feature, effects[feature])
        folders.mark_complete(spark, model_path)
        return EffectsModel(base_model, effects)

    def load(self, spark: SparkSession, work_dir: str) -> EffectsModel:
        """Load the latest complete model version saved by ``train``."""
        model_path = get_latest_version_path(spark, f"{work_dir}/{self.base.name}")
        effects = {
            feature: spark.read.parquet(f"{model_path}/{feature}")
            for feature in self.labels()
        }
        return EffectsModel(self.base.load(spark, model_path), effects)

    def score(self, model: EffectsModel, df: DataFrame, output_col: str) -> DataFrame:
        """Add the predicted probability as ``output_col``."""
        scored = self.base.score(model.base, df, output_col).withColumns(self.labels())
        for feature, effects_df in model.effects.items():
            scored = _apply_effects(scored, output_col, feature, effects_df)
        return scored.select(*df.columns, output_col)


def _apply_effects(
    df: DataFrame, prob_col: str, feature: str, effects_df: DataFrame
) -> DataFrame:
    scaled_prob = col(prob_col) * exp(zeroifnull("effect"))
    adjusted_prob = scaled_prob / (scaled_prob + (1 - col(prob_col)))
    return (
        skew_join(df, effects_df, feature, "left")
        .withColumn(prob_col, adjusted_prob)
        .drop("effect")
    )
