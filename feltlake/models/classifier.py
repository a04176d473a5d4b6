"""Train, persist and evaluate the logistic regression models used for predictions.

Features are SQL expressions over the columns of the examples. Nulls are imputed as 0.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
)
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feltlake.plans.scratch import checkpoint
from feltlake.schemas import Table
from feltlake.sources.folders import escape_glob
from feltlake.sources.warehouse import Change, Warehouse, upsert

log = logging.getLogger(__name__)

# One row per model, for its latest fit. The baseline always predicts the training positive rate.
MODELS = Table(
    "models",
    {
        "model": "string",
        "folder": "string",
        "features": "array<string>",
        "n_held_out": "bigint",
        "log_loss": "double",
        "baseline_log_loss": "double",
        "area_under_roc": "double",
    },
    key=("model",),
)

_MIN_PROBABILITY = 1e-6
_N_SCORE_BINS = 1000


def train_and_score(
    warehouse: Warehouse,
    name: str,
    examples: DataFrame,
    features: Sequence[str],
    *extra_changes: Change,
) -> DataFrame:
    """Train and save a model, then add its predicted probability to each example as ``chance``.

    ``examples`` must have a boolean ``label``. Rows marked ``held_out`` are excluded from training
    and used for evaluation; the metrics are logged and upserted into the ``models`` table.
    """
    folder = f"_models/{name}-{uuid.uuid4().hex[:12]}"
    aggregated = _aggregate_examples(examples.filter("NOT held_out"), features)
    n_examples, n_positives = aggregated.selectExpr("sum(n)", "sum(hits)").first()
    # Normalize the weights: with large counts, Spark's initial estimates are near 0 or 1 and diverge.
    training = aggregated.selectExpr(
        "features", "hits / n AS label", f"n / {n_examples} AS weight"
    )
    # Newton's method converges in a few passes, to the same coefficients for any partitioning.
    regression = GeneralizedLinearRegression(
        family="binomial", weightCol="weight", tol=1e-5
    )
    regression.fit(training).save((warehouse.location / folder).uri)

    scored = _score_examples(warehouse, folder, features, examples)
    model_record = _evaluation_metrics(
        scored.filter("held_out"), n_positives / n_examples
    ).withColumns(
        {
            "model": F.lit(name),
            "folder": F.lit(folder),
            "features": F.lit(list(features)),
        }
    )
    parts = warehouse.load(
        f"train {name}", [upsert(MODELS, model_record), *extra_changes]
    )
    if log.isEnabledFor(logging.INFO):
        metrics = warehouse.read_parts(MODELS, parts).drop("features").first()
        log.info("trained %s", metrics.asDict())
    return scored


def score(warehouse: Warehouse, name: str, examples: DataFrame) -> DataFrame:
    """Add the probability predicted by the latest saved version of model ``name`` as ``chance``."""
    model_record = warehouse.read(MODELS).filter(F.col("model") == name).first()
    if model_record is None:
        raise LookupError(f"no model {name!r} in {warehouse.location.uri}")
    return _score_examples(
        warehouse, model_record["folder"], model_record["features"], examples
    )


def _values(features: Sequence[str]) -> list[str]:
    return [f"coalesce(double({feature}), 0)" for feature in features]


def _aggregate_examples(examples: DataFrame, features: Sequence[str]) -> DataFrame:
    """Count the examples (``n``) and positive labels (``hits``) per distinct feature vector.

    Training on these counts is equivalent to training on the raw examples. Features have low
    cardinality, so the table scanned in each iteration stays bounded as the data grows.
    """
    feature_columns = [f"x{i}" for i in range(len(features))]
    rows = examples.selectExpr(*_values(features), "label").toDF(
        *feature_columns, "label"
    )
    return checkpoint(
        rows.union(_build_prior_examples(examples.sparkSession, len(features)))
        .groupBy(*feature_columns)
        .agg(F.count("*").alias("n"), F.count_if("label").alias("hits"))
        .select(
            array_to_vector(F.array(*feature_columns)).alias("features"), "n", "hits"
        )
    )


def _build_prior_examples(spark: SparkSession, n_features: int) -> DataFrame:
    """Build a positive and a negative pseudo-example for each one-hot vector and the zero vector.

    Their effect is negligible on large datasets, but they keep the coefficients finite when there
    is little or no training data.
    """
    one_hot_exprs = _values([f"id = {i}" for i in range(n_features)])
    return spark.range(0, n_features + 1, 1, 1).selectExpr(
        *one_hot_exprs, "explode(array(false, true))"
    )


def _score_examples(
    warehouse: Warehouse, folder: str, features: Sequence[str], examples: DataFrame
) -> DataFrame:
    """Score examples with the saved coefficients inlined in SQL, to avoid a vector per row."""
    model = GeneralizedLinearRegressionModel.load(
        escape_glob((warehouse.location / folder).uri)
    )
    weights = model.coefficients.toArray().tolist()
    terms = (
        f"{weight!r}D * {value}" for weight, value in zip(weights, _values(features))
    )
    log_odds = " + ".join([f"{model.intercept!r}D", *terms])
    # Round off floating-point noise, which depends on the summation order during training.
    rounded = F.expr(f"rint(1e8 / (1 + exp(-({log_odds})))) / 1e8")
    probability = F.least(
        F.greatest(rounded, F.lit(_MIN_PROBABILITY)), F.lit(1 - _MIN_PROBABILITY)
    )
    return examples.withColumn("chance", probability)


def _evaluation_metrics(held_out: DataFrame, base_rate: float) -> DataFrame:
    """Compute model and baseline log loss, and ROC AUC over a fixed number of score bins."""
    bins = held_out.groupBy(
        "held_out", F.floor(F.col("chance") * _N_SCORE_BINS).alias("band")
    ).agg(
        F.expr("double(count_if(label)) AS hits"),
        F.expr("double(count_if(NOT label)) AS misses"),
        F.expr("-sum(ln(IF(label, chance, 1 - chance))) AS loss"),
    )
    cumulative_window = Window.partitionBy("held_out").orderBy("band")
    negatives_below = F.sum("misses").over(cumulative_window) - F.col("misses") / 2
    return bins.withColumn("outranked", negatives_below).selectExpr(
        "coalesce(sum(hits + misses), 0) AS n_held_out",
        "sum(loss) / sum(hits + misses) AS log_loss",
        f"-sum(hits * ln({base_rate}) + misses * ln(1 - {base_rate})) / sum(hits + misses)"
        " AS baseline_log_loss",
        "try_divide(sum(hits * outranked), sum(hits) * sum(misses)) AS area_under_roc",
    )
