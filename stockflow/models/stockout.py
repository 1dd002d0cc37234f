"""Predict the probability that an in-stock variant sells out within two weeks."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import SQLTransformer
from pyspark.ml.regression import GeneralizedLinearRegression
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

HORIZON_DAYS = 14
MAX_ITERATIONS = 25


def _filter_in_stock(examples: DataFrame) -> DataFrame:
    return examples.filter(F.col("stock") > 0)


def fit_risk(train_df: DataFrame, max_steps: int = MAX_ITERATIONS) -> PipelineModel:
    """Fit a logistic regression with up to ``max_steps`` Newton iterations, each one pass over the data.

    If either class is missing from the training set, fall back to a heuristic comparing recent demand with stock.
    """
    labelled = _filter_in_stock(train_df).withColumn(
        "label", F.col("sold_out").cast("double")
    )
    if labelled.select("label").distinct().count() < 2:
        return PipelineModel(
            [SQLTransformer(statement="SELECT *, cover_28d AS risk FROM __THIS__")]
        )
    regression = GeneralizedLinearRegression(
        family="binomial",
        regParam=0.01,
        maxIter=max_steps,
        tol=1e-3,
        predictionCol="risk",
    )
    return Pipeline(stages=[build_feature_assembler(), regression]).fit(labelled)


def predict_risk(model: PipelineModel, examples: DataFrame) -> DataFrame:
    """Return the in-stock examples with a ``risk`` score between 0 and 1."""
    return model.transform(_filter_in_stock(examples)).withColumn(
        "risk", F.round("risk", 6)
    )


def compute_risk_metrics(predictions: DataFrame) -> DataFrame:
    """Return a single row with the variant and stockout counts, Brier score and ROC AUC."""
    labelled = predictions.withColumn("label", F.col("sold_out").cast("double"))
    auc = BinaryClassificationEvaluator(rawPredictionCol="risk").evaluate(labelled)
    return labelled.agg(
        F.count("*").alias("variants"),
        F.count_if("sold_out").alias("sold_out_variants"),
        F.avg(F.pow(F.col("risk") - F.col("label"), 2)).alias("brier_score"),
        F.when(F.min("label") < F.max("label"), auc).alias("area_under_roc"),
    )


def train_stockout_risk(
    spark: SparkSession, history: str, output: str, max_steps: int = MAX_ITERATIONS
) -> DataFrame:
    """Train with the last two weeks held out, and return predicted risk and actual stockouts for the holdout.

    Publishes ``model``, ``predictions`` and ``metrics``, including the number of training iterations.
    """
    examples = split_examples(scan_history(spark, history), HORIZON_DAYS)
    model = fit_risk(examples.training, max_steps)
    save_model(spark, model, output)
    test_predictions = predict_risk(model, examples.test).select(
        *VARIANT_KEY, F.col("stock").alias("stock_at_cutoff"), "sold_out", "risk"
    )
    predictions = publish(test_predictions, f"{output}/predictions")
    num_iterations = (
        model.stages[-1].summary.numIterations if len(model.stages) > 1 else 0
    )
    publish(
        compute_risk_metrics(predictions).withColumn(
            "fit_steps", F.lit(num_iterations)
        ),
        f"{output}/metrics",
    )
    return predictions


def score_stockout_risk(
    spark: SparkSession, history: str, model: str, output: str
) -> DataFrame:
    """Load a saved model and publish its risk scores for the two weeks after the history ends."""
    examples = build_inference_examples(scan_history(spark, history), HORIZON_DAYS)
    return publish(
        predict_risk(load_model(spark, model), examples).select(
            *VARIANT_KEY, "stock", "risk"
        ),
        output,
    )
