"""Train, save and apply supervised models.

The train/test split is by time, never random: a model is trained on earlier data and tested on
later data. Each category seen in training has its own coefficient; unseen ones have no effect.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import (
    OneHotEncoder,
    SQLTransformer,
    StringIndexer,
    VectorAssembler,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, lit

from taxiway.sources import folders
from taxiway.sources.scratch import Staged

TRAIN_UNTIL = datetime(2026, 4, 10, tzinfo=UTC)

# Precision of the Gaussian prior on each coefficient. It shrinks the effect of a rare aircraft or
# route towards zero, and its influence decreases as the row count grows.
PRIOR_PRECISION = 10.0

_FALLBACK_COLUMN = "fallback_prediction"


@dataclass(frozen=True)
class Predictor:
    """A model specification: its features, fit function and prediction expression.

    ``fit`` returns None if there is no training data; the SQL literal ``fallback`` is then
    predicted for every row.
    """

    name: str
    features: Callable[[], dict[str, Column]]
    fit: Callable[[DataFrame], PipelineModel | None]
    prediction: Callable[[], Column]
    fallback: str

    def train(self, df: DataFrame, label: Column, work_dir: str) -> PipelineModel:
        """Fit a model, save it as the next version under ``work_dir``, and return it reloaded.

        Reloading drops the training summary, which would otherwise be serialized into every task
        along with its Spark session.
        """
        features = self.features()
        examples = df.withColumns({**features, "label": label}).select(
            *features, "label"
        )
        model = self.fit(examples)
        if model is None:
            fallback_sql = (
                f"SELECT *, {self.fallback} AS {_FALLBACK_COLUMN} FROM __THIS__"
            )
            model = PipelineModel([SQLTransformer(statement=fallback_sql)])
        model_path = get_next_version_path(df.sparkSession, f"{work_dir}/{self.name}")
        model.save(model_path)
        folders.mark_complete(df.sparkSession, model_path)
        return PipelineModel.load(model_path)

    def load(self, spark: SparkSession, work_dir: str) -> PipelineModel:
        """Load the latest complete model version saved by ``train``."""
        return PipelineModel.load(
            get_latest_version_path(spark, f"{work_dir}/{self.name}")
        )

    def score(self, model: PipelineModel, df: DataFrame, output_col: str) -> DataFrame:
        """Add the model's prediction as ``output_col``."""
        scored = model.transform(df.withColumns(self.features()))
        prediction = (
            col(_FALLBACK_COLUMN)
            if _FALLBACK_COLUMN in scored.columns
            else self.prediction()
        )
        return scored.select(*df.columns, prediction.alias(output_col))


def get_next_version_path(spark: SparkSession, root: str) -> str:
    """Return the path at which to save a model's next version."""
    versions = folders.list_children(spark, root)
    return f"{root}/{int(versions[-1]) + 1 if versions else 1:06d}"


def get_latest_version_path(spark: SparkSession, root: str) -> str:
    """Return the path of the latest version marked complete."""
    for version in reversed(folders.list_children(spark, root)):
        if folders.is_complete(spark, f"{root}/{version}"):
            return f"{root}/{version}"
    raise FileNotFoundError(f"no saved model in {root}")


def categorical_feature(*parts: Column | str) -> Column:
    """Build a categorical feature, prefixed because Spark rejects empty category names."""
    return concat_ws(">", lit("is"), *parts)


def get_feature_names(examples: DataFrame) -> Sequence[str]:
    """Return all column names of the training examples except the label."""
    return [name for name in examples.columns if name != "label"]


def fit_logistic(examples: DataFrame) -> PipelineModel | None:
    """Fit a logistic regression, one-hot encoding string features and using numeric ones as is.

    Duplicate examples are first aggregated into one weighted row, so the optimizer iterates over
    distinct combinations rather than over every flight or ticket.
    """
    staged = Staged(
        examples.groupBy(*examples.columns).count(), examples=F.sum("count")
    )
    if not staged.metrics["examples"]:
        return None
    categorical_cols = [name for name, dtype in examples.dtypes if dtype == "string"]
    numeric_cols = [
        name for name in get_feature_names(examples) if name not in categorical_cols
    ]
    index_cols, onehot_cols = (
        [f"{name}_{suffix}" for name in categorical_cols]
        for suffix in ("index", "flags")
    )
    feature_stages = [
        StringIndexer(
            inputCols=categorical_cols, outputCols=index_cols, handleInvalid="keep"
        ),
        OneHotEncoder(inputCols=index_cols, outputCols=onehot_cols),
        VectorAssembler(inputCols=[*numeric_cols, *onehot_cols], outputCol="features"),
    ]
    regression = LogisticRegression(
        family="binomial",
        weightCol="count",
        regParam=PRIOR_PRECISION / staged.metrics["examples"],
        standardization=False,
        tol=1e-4,
    )
    with staged as train_df:
        return Pipeline(stages=[*feature_stages, regression]).fit(train_df)


def positive_probability() -> Column:
    """Return the positive-class probability from a model fitted by ``fit_logistic``."""
    return vector_to_array(col("probability"))[1]
