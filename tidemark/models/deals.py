"""Models that predict a deal's win probability and amount.

Both are linear models on hashed features. Feature hashing needs no vocabulary of owners, so the
model stays the same small size at any cardinality and unseen values need no special handling. Each
job saves its model and writes a ``model_card`` table with the model path and test set metrics.
"""

from __future__ import annotations

from datetime import datetime
from math import log

from pyspark.ml import Pipeline, PipelineModel, Predictor
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    concat_ws,
    count,
    count_if,
    exp,
    lit,
    percentile_approx,
    when,
)

from tidemark.entities import DEALS
from tidemark.folders import Folder, resolve_output_folder
from tidemark.functions.records import is_won
from tidemark.models.splits import (
    TEST,
    TEST_SPLIT_START,
    TRAIN,
    data_split,
    filter_split,
)
from tidemark.operators.merge import union_by_name
from tidemark.operators.staging import create_control_table, stage
from tidemark.sinks.tables import publish, read_published
from tidemark.sources.inputs import Inputs

HASHED_FEATURES = 2**16
MAX_ITERATIONS = 40

# L2 regularization strength, in rows: the evidence needed to move a weight away from zero.
PRIOR_ROWS = 5.0

# Numeric features are log ratios to these baselines, so missing values are imputed as typical.
TYPICAL_SEATS = 12
TYPICAL_AMOUNT = 3_000

_CATEGORICAL_COLUMNS = ["owner_id", "deal_type", "lead_source"]
_DETAIL_COLUMNS = ["deal_type", "lead_source", "seats", "amount"]


def _with_features(deals: DataFrame) -> DataFrame:
    def log_ratio(name: str, baseline: int) -> Column:
        return when(
            col(name) > 0, F.log(col(name).cast("double") / baseline)
        ).otherwise(0.0)

    return deals.withColumns(
        {
            "log_seats": log_ratio("seats", TYPICAL_SEATS),
            "log_amount": log_ratio("amount", TYPICAL_AMOUNT),
            "has_seats": (col("seats") > 0).eqNullSafe(True),
            "has_amount": (col("amount") > 0).eqNullSafe(True),
            **{
                f"{name}_level": concat_ws("=", lit(name), name)
                for name in _CATEGORICAL_COLUMNS
            },
        }
    )


def _fit_pipeline(
    train_df: DataFrame, numeric_cols: list[str], estimator: Predictor
) -> PipelineModel:
    """Fit an L2-regularized model of ``label`` on the categorical columns and ``numeric_cols``."""
    input_cols = [f"{name}_level" for name in _CATEGORICAL_COLUMNS]
    input_cols += [
        f"{prefix}_{name}" for name in numeric_cols for prefix in ("log", "has")
    ]
    hasher = FeatureHasher(
        numFeatures=HASHED_FEATURES, inputCols=input_cols, outputCol="features"
    )
    reg_param = PRIOR_ROWS / train_df.count()
    estimator.setParams(
        regParam=reg_param, standardization=False, maxIter=MAX_ITERATIONS, tol=1e-4
    )
    return Pipeline(stages=[hasher, estimator]).fit(_with_features(train_df))


def _save_model(model: PipelineModel, metrics: DataFrame, folder: Folder) -> None:
    path = (folder.unique_child("model") / "fitted").path
    model.save(path)
    publish(metrics.withColumn("model_path", lit(path)), folder / "model_card")


def load_model(folder: Folder) -> PipelineModel:
    """Load the model most recently saved to ``folder``."""
    model_card = read_published(folder / "model_card")
    if model_card is None:
        raise FileNotFoundError(f"No model has been saved to {folder.path}")
    return PipelineModel.load(model_card.first().model_path)


def with_win_probability(deals: DataFrame, model: PipelineModel) -> DataFrame:
    """Add ``win_probability`` to typed deals."""
    scored = model.transform(_with_features(deals))
    return scored.select(
        *deals.columns, vector_to_array("probability")[1].alias("win_probability")
    )


def with_predicted_amount(deals: DataFrame, model: PipelineModel) -> DataFrame:
    """Add ``predicted_amount`` to typed deals."""
    scored = model.transform(_with_features(deals))
    return scored.select(*deals.columns, exp("prediction").alias("predicted_amount"))


def deal_win_model(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    test_from: datetime = TEST_SPLIT_START,
) -> DataFrame:
    """Train a win probability model on closed deals and score all deals."""
    won = is_won(col("stage"))
    deals = Inputs(spark, data_dir).stored_details(DEALS, ["stage", *_DETAIL_COLUMNS])
    split = data_split(won.isNotNull(), test_from)
    deals = stage(
        deals.select(
            "record_id", "owner_id", *_DETAIL_COLUMNS, won.alias("is_won"), split
        )
    )

    # Add one featureless win and one loss to keep the odds finite when a class is missing.
    prior = create_control_table(spark, [(True,), (False,)], "is_won boolean")
    label = col("is_won").cast("double")
    train_df = union_by_name([filter_split(deals, TRAIN), prior]).withColumn(
        "label", label
    )
    model = _fit_pipeline(train_df, ["seats", "amount"], LogisticRegression())
    scored = with_win_probability(deals, model)

    test_df = filter_split(scored, TEST).withColumn("label", label)
    test_count, win_count = (
        filter_split(deals, TEST).agg(count("*"), count_if("is_won")).first()
    )
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="win_probability")
    auc = evaluator.evaluate(test_df) if 0 < win_count < test_count else None
    metrics = create_control_table(
        spark, [(test_count, auc)], "test_rows bigint, area_under_roc double"
    )
    _save_model(model, metrics, resolve_output_folder(spark, out_dir))
    return scored.select("record_id", "data_split", "is_won", "win_probability")


def deal_amount_model(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    test_from: datetime = TEST_SPLIT_START,
) -> DataFrame:
    """Train a log-amount regression on priced deals and predict the amount of every deal."""
    amount = col("amount")
    deals = Inputs(spark, data_dir).stored_details(DEALS, _DETAIL_COLUMNS)
    split = data_split(amount > 0, test_from)
    deals = stage(deals.select("record_id", "owner_id", *_DETAIL_COLUMNS, split))

    train_df = filter_split(deals, TRAIN).withColumn("label", F.log(amount))
    (median,) = train_df.agg(percentile_approx("label", 0.5)).first()
    if median is None:
        median = log(TYPICAL_AMOUNT)
        train_df = union_by_name(
            [train_df, create_control_table(spark, [(median,)], "label double")]
        )
    model = _fit_pipeline(train_df, ["seats"], LinearRegression())
    scored = with_predicted_amount(deals, model)

    metrics = filter_split(scored, TEST).agg(
        count("*").alias("test_rows"),
        avg(F.abs(F.log("predicted_amount") - F.log(amount))).alias("mean_log_error"),
        avg(F.abs(median - F.log(amount))).alias("median_guess_log_error"),
    )
    _save_model(model, metrics, resolve_output_folder(spark, out_dir))
    return scored.select("record_id", "data_split", "amount", "predicted_amount")
