"""Predict the probability that an order line misses OTIF, using features available at order time."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, expr

from lotline.layers.lake import open_star
from lotline.layers.star import Star
from lotline.models.evaluation import SPLIT_DAY, report_errors
from lotline.operators.reshape import union_all
from lotline.sources.literals import literal_rows
from lotline.sources.scratch import output_folder, staged
from lotline.sources.storage import save_result

_LEAD_DAYS = "rint(promised_date_day - order_date_day)"
_PREDICTORS = {
    "plant_id": "plant_id",
    "family": "family",
    "lane": "concat_ws('>', plant_region, customer_region)",
    "unpromised": "promised_date_day IS NULL",
    # The signed log transform limits the influence of outliers from mistyped promised dates.
    "lead_days": f"sign({_LEAD_DAYS}) * log1p(abs({_LEAD_DAYS}))",
}


def order_features(star: Star) -> DataFrame:
    """Build the features and label for each order line. Features exclude shipment and batch data to avoid leakage."""
    return star.lines_with("family", "plant_region", "customer_region").selectExpr(
        "order_id",
        "order_date_day",
        "NOT otif AS missed",
        *(f"{expression} AS {name}" for name, expression in _PREDICTORS.items()),
    )


def aggregate_training_rows(features: DataFrame) -> DataFrame:
    """Collapse identical examples into weighted rows, so the cost per solver iteration does not grow with the data.

    A pseudo-count of 0.5 per class is added as a prior, which keeps the fit finite on any training set.
    """
    weighted = features.groupBy(*_PREDICTORS, expr("double(missed) AS label")).agg(
        expr("double(count(*)) AS weight")
    )
    prior = literal_rows(
        features.sparkSession, [(0.0, 0.5), (1.0, 0.5)], "label double, weight double"
    )
    return union_all([weighted, prior])


def fit_miss_model(train_df: DataFrame) -> PipelineModel:
    """Fit a logistic regression. Hashing needs no vocabulary, so missing, misspelt and unseen values can be scored."""
    hasher = FeatureHasher(
        inputCols=list(_PREDICTORS), outputCol="features", numFeatures=2**14
    )
    regression = LogisticRegression(
        weightCol="weight", regParam=1e-4, maxIter=40, tol=1e-5
    )
    return Pipeline(stages=[hasher, regression]).fit(train_df)


def score_lines(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Return the predicted miss probability and actual outcome for each order line."""
    probability = vector_to_array(col("probability"))[1]
    return model.transform(features).select(
        "order_id", "missed", probability.alias("miss_probability")
    )


def otif_miss_risk_model(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    split_day: int = SPLIT_DAY,
) -> DataFrame:
    """Train the OTIF miss model on orders before ``split_day``, save it and score the holdout orders."""
    output_path = output_folder(spark, output_dir)
    model_path = f"{output_path}/miss_risk_model"
    star = open_star(spark, source_dir)
    features = star.for_several_passes(order_features(star))
    with staged(
        aggregate_training_rows(features.filter(col("order_date_day") < split_day))
    ) as train_df:
        fit_miss_model(train_df).write().overwrite().save(model_path)
        baseline_miss_rate = train_df.selectExpr(
            "sum(label * weight) / sum(weight)"
        ).first()[0]
    scores = score_lines(
        PipelineModel.load(model_path),
        features.filter(col("order_date_day") >= split_day),
    )
    saved_scores = save_result(scores, "miss_risk_scores", output_path)
    label = col("missed").cast("double")
    metrics = saved_scores.agg(
        avg((col("miss_probability") - label) ** 2).alias("model_mean_squared_error"),
        avg((baseline_miss_rate - label) ** 2).alias("baseline_mean_squared_error"),
    )
    report_errors(metrics, "miss_risk_errors", output_path)
    return saved_scores
