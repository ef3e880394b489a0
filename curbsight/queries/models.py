"""Models trained on the stored results."""

from pyspark.sql import DataFrame, SparkSession

from curbsight.operators import rhythm, scenes
from curbsight.sources.catalog import read_table, read_tables


def forecast_hourly_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest hourly car forecasts per camera on the last three days, training on earlier days."""
    return rhythm.backtest_forecast(read_table(spark, data_dir, "results"))


def fill_profile_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute car traffic for each hour of a camera's daily profile from its other hours."""
    return rhythm.impute_hourly_profiles(read_table(spark, data_dir, "results"))


def cluster_camera_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster cameras into four street types by the shape of their daily car traffic profiles."""
    return rhythm.cluster_profiles(
        rhythm.daily_profiles(read_table(spark, data_dir, "results"))
    )


def score_unusual_scenes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each result's anomaly score against its camera's typical object mix and positions."""
    return scenes.score_unusual_scenes(read_table(spark, data_dir, "results"))


def score_new_scenes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each new scene's anomaly score against its camera's historical results."""
    return scenes.score_new_scenes(
        *read_tables(spark, data_dir, "new_scenes", "results")
    )
