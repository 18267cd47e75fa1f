"""Entry points that run the ML models on an input directory."""

from pyspark.sql import DataFrame, SparkSession

from shelftally.learning.dead_stock import predict_latest_month
from shelftally.learning.store_forecast import forecast_latest_month
from shelftally.learning.store_segments import assign_segments, compute_therapy_mixes
from shelftally.learning.therapy_areas import label_product_names, predict_areas
from shelftally.model.lines import filter_clean_rows
from shelftally.model.star import DerivedModel
from shelftally.sources.tables import read_category_map, read_table


def suggest_therapy_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a therapy area for every product name, training on those with a mapped category."""
    clean_df = filter_clean_rows(read_table(spark, data_dir, "stock_history"))
    return predict_areas(
        label_product_names(clean_df, read_category_map(spark, data_dir))
    )


def forecast_store_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each store's stock value one month ahead, backtested on the latest month."""
    return forecast_latest_month(DerivedModel.read(spark, data_dir))


def predict_dead_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the dead-stock probability per store and product, backtested on the latest month."""
    return predict_latest_month(DerivedModel.read(spark, data_dir))


def segment_stores(spark: SparkSession, data_dir: str, count: int = 5) -> DataFrame:
    """Cluster stores by therapy-area mix for like-for-like comparison."""
    stock_df = read_table(spark, data_dir, "stock_history")
    return assign_segments(
        compute_therapy_mixes(stock_df, read_category_map(spark, data_dir)), count
    )
