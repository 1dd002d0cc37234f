"""Forecast each variant's units sold over the next four weeks."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.models.features import (
    build_feature_assembler,
    build_inference_examples,
    split_examples,
)
from stockflow.models.store import load_model, save_model
from stockflow.schemas import VARIANT_KEY
from stockflow.sources.stored import publish
from stockflow.sources.tables import scan_history

HORIZON_DAYS = 28


def fit_forecast(train_df: DataFrame) -> PipelineModel:
    """Fit a ridge regression on log units in a single pass over the training data.

    If the training set is empty, fall back to a naive forecast that repeats the last four weeks.
    """
    if train_df.isEmpty():
        return PipelineModel(
            [
                SQLTransformer(
                    statement="SELECT *, log1p(past_units) AS prediction FROM __THIS__"
                )
            ]
        )
    regression = LinearRegression(solver="normal", regParam=0.01)
    return Pipeline(stages=[build_feature_assembler(), regression]).fit(
        train_df.withColumn("label", F.log1p("future_units"))
    )


def predict_units(model: PipelineModel, examples: DataFrame) -> DataFrame:
    """Score the examples and add a non-negative ``predicted_units`` column."""
    predicted_units = F.round(F.expm1(F.greatest("prediction", F.lit(0))), 4)
    return model.transform(examples).withColumn("predicted_units", predicted_units)


def train_demand_forecast(spark: SparkSession, history: str, output: str) -> DataFrame:
    """Train with the last four weeks held out, and return predicted and actual units for the holdout.

    Publishes ``model``, ``predictions`` and ``metrics``. The metrics report mean squared log error
    for both the model and a naive baseline that repeats the previous four weeks.
    """
    examples = split_examples(scan_history(spark, history), HORIZON_DAYS)
    model = fit_forecast(examples.training)
    save_model(spark, model, output)
    test_predictions = predict_units(model, examples.test).select(
        *VARIANT_KEY,
        F.col("future_units").alias("actual_units"),
        F.col("past_units").alias("baseline_units"),
        "predicted_units",
    )
    predictions = publish(test_predictions, f"{output}/predictions")
    error_metrics = [
        F.avg(F.pow(F.log1p(units_col) - F.log1p("actual_units"), 2)).alias(name)
        for name, units_col in (
            ("model_error", "predicted_units"),
            ("baseline_error", "baseline_units"),
        )
    ]
    publish(
        predictions.agg(F.count("*").alias("variants"), *error_metrics),
        f"{output}/metrics",
    )
    return predictions


def forecast_demand(
    spark: SparkSession, history: str, model: str, output: str
) -> DataFrame:
    """Load a saved model and publish its forecast for the four weeks after the history ends."""
    examples = build_inference_examples(scan_history(spark, history), HORIZON_DAYS)
    return publish(
        predict_units(load_model(spark, model), examples).select(
            *VARIANT_KEY, "predicted_units"
        ),
        output,
    )
