"""Query entry points that run each estimate or model on the stock history in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from stockflow.models import clusters, demand, forecast, hidden_sales, stockout
from stockflow.session import create_scratch_folder
from stockflow.sources.tables import read_table, table_path


def _history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stock_history")


def _get_history_and_model_paths(spark: SparkSession, data_dir: str) -> tuple[str, str]:
    return table_path(data_dir, "stock_history"), create_scratch_folder(spark, "model")


def smoothed_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exponentially smoothed daily demand per variant."""
    return demand.smoothed_demand(_history(spark, data_dir))


def sales_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find dates with unusually high sales for each variant."""
    return demand.sales_anomalies(_history(spark, data_dir))


def price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the price elasticity of demand per shop."""
    return demand.price_elasticity(_history(spark, data_dir))


def hidden_sales_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate sales masked by restocks and returns per variant."""
    return hidden_sales.hidden_sales_estimate(_history(spark, data_dir))


def demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predicted and actual units for the last four weeks of history."""
    return forecast.train_demand_forecast(
        spark, *_get_history_and_model_paths(spark, data_dir)
    )


def stockout_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predicted risk and actual stockouts for the last two weeks of history."""
    return stockout.train_stockout_risk(
        spark, *_get_history_and_model_paths(spark, data_dir)
    )


def weekday_pattern_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster products by their day-of-week sales pattern."""
    return clusters.cluster_weekday_patterns(
        spark, *_get_history_and_model_paths(spark, data_dir)
    )
