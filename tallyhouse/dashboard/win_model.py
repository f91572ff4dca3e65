"""Deal win probability model, trained on closed deals to cross-check manually entered probabilities.

The model only uses features that are known regardless of a deal's outcome. Stage, probability,
expected revenue and dates are excluded to avoid target leakage.
"""

from dataclasses import asdict, dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.marts.sales import exclude_test_deals
from tallyhouse.models import model
from tallyhouse.session import scratch_path
from tallyhouse.settings import Settings
from tallyhouse.staging import crm

CATEGORICAL_FEATURES = ("marketing_channel", "lead_source", "owner_name")
BOOLEAN_FEATURES = ("is_commercial", "has_tasks", "has_events", "has_calls")
# Feature hashing keeps the model size fixed regardless of owner and channel cardinality.
NUM_HASHED_FEATURES = 2**12
# Strength of the prior (L2 regularization), which shrinks the weights of rare values towards zero.
PRIOR_DEALS = 30.0


@dataclass(frozen=True)
class ModelMetrics:
    """Evaluation metrics on the holdout set of closed deals."""

    deals: int
    win_rate: float | None
    mean_probability: float | None
    area_under_roc: float | None


@model(crm.deals, reused=True)
def examples(deals: DataFrame, settings: Settings) -> DataFrame:
    """Build features for non-test deals. Closed deals created this year form the holdout set."""
    is_closed = F.col("outcome") != "open"
    amount = F.col("amount")
    split = (
        F.when(~is_closed, "open")
        .when(F.year("created_date") < settings.today.year, "train")
        .otherwise("test")
    )
    return (
        exclude_test_deals(deals)
        .dropna(subset=["created_date"])
        .select(
            "deal_id",
            split.alias("split"),
            F.when(is_closed, F.col("outcome") == "won").alias("is_won"),
            *(
                F.coalesce(name, F.lit("(unset)")).alias(name)
                for name in CATEGORICAL_FEATURES
            ),
            *BOOLEAN_FEATURES,
            F.when(amount > 0, True).otherwise(False).alias("has_amount"),
            F.when(amount > 0, F.log1p(amount)).otherwise(0.0).alias("log_amount"),
        )
    )


@model(examples)
def deal_win_model(deals: DataFrame) -> DataFrame:
    """Predict each non-test deal's win probability. See `deal_win_model_quality` for metrics."""
    return predict_win_probabilities(deals)


@model(deal_win_model)
def deal_win_model_quality(scored: DataFrame) -> DataFrame:
    """Return one row of ranking and calibration metrics for closed deals created this year."""
    metrics = asdict(evaluate_holdout(scored))
    return scored.sparkSession.range(1).select(
        F.lit(metrics.pop("deals")).cast("bigint").alias("deals"),
        *(F.lit(value).cast("double").alias(name) for name, value in metrics.items()),
    )


def predict_win_probabilities(deals: DataFrame) -> DataFrame:
    """Fit a logistic regression on the training split and predict every deal's win probability."""
    is_training = F.col("split") == "train"
    output_columns = ["deal_id", "split", "is_won"]
    train_count, won_count = (
        deals.filter(is_training).agg(F.count("*"), F.count_if("is_won")).first()
    )
    if won_count in (0, train_count):
        base_rate = (won_count + 1) / (train_count + 2)
        return deals.select(*output_columns, F.lit(base_rate).alias("win_probability"))

    feature_columns = [
        *CATEGORICAL_FEATURES,
        *BOOLEAN_FEATURES,
        "has_amount",
        "log_amount",
    ]
    hasher = FeatureHasher(
        inputCols=feature_columns, outputCol="features", numFeatures=NUM_HASHED_FEATURES
    )
    features_df = hasher.transform(deals).withColumn(
        "label", F.col("is_won").cast("double")
    )
    estimator = LogisticRegression(regParam=PRIOR_DEALS / train_count, tol=1e-5)
    fitted_model = _strip_training_summary(
        deals.sparkSession, estimator.fit(features_df.filter(is_training))
    )
    scored = fitted_model.transform(features_df)
    return scored.select(
        *output_columns, vector_to_array("probability")[1].alias("win_probability")
    )


def evaluate_holdout(scored: DataFrame) -> ModelMetrics:
    """Evaluate the output of `predict_win_probabilities` on the holdout set."""
    holdout_df = scored.filter("split = 'test'").withColumn(
        "label", F.col("is_won").cast("double")
    )
    deal_count, win_rate, mean_probability = holdout_df.agg(
        F.count("*"), F.avg("label"), F.avg("win_probability")
    ).first()
    has_both_classes = deal_count > 0 and 0 < win_rate < 1
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="win_probability")
    return ModelMetrics(
        deal_count,
        win_rate,
        mean_probability,
        evaluator.evaluate(holdout_df) if has_both_classes else None,
    )


def _strip_training_summary(
    spark: SparkSession, fitted_model: LogisticRegressionModel
) -> LogisticRegressionModel:
    """Save and reload the model to drop its training summary.

    Scoring serializes the model to every task. The summary references the SparkSession, which
    Spark can't serialize once an `Observation` has been used in it.
    """
    path = scratch_path(spark, "win-model")
    fitted_model.write().session(spark).save(path)
    return LogisticRegressionModel.read().session(spark).load(path)
