"""Input tables for the named queries, each stored as a ``<name>.parquet`` file or directory."""

from pyspark.sql import DataFrame, SparkSession

from tillguard import schema
from tillguard.sources.tables import read_table

TABLES = {
    "tx_history": schema.LOADED_TRANSACTIONS,
    "tx_arrivals": schema.ARRIVALS,
    "tx_feed": schema.FEED,
    "batch_files": schema.BATCH_FILES,
    "scoring_requests": schema.RECEIVED_REQUESTS,
    "request_lines": schema.REQUEST_LINES,
    "fraud_reports": schema.REPORTS,
    "score_log": schema.SCORE_LOG,
    "model_trees": schema.MODEL_TREES,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, table_path(data_dir, name), TABLES[name])
