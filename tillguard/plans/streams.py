"""Queries that replay the tables through the streaming jobs and return their stored output."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from tillguard.jobs.features import publish_snapshot, save_codes
from tillguard.plans.data_folder import table, table_path
from tillguard.plans.training import train_and_save_model
from tillguard.session import concurrently
from tillguard.storage.scratch import create_scratch_folder
from tillguard.storage.stored_table import StoredTable
from tillguard.streaming import features, ingest, monitoring, scoring
from tillguard.streaming.replay import ReplaySource, replay

# The arrival-time column of each table.
_ARRIVAL_COLUMNS = {
    "tx_history": "batch_date",
    "tx_feed": "delivered_at",
    "scoring_requests": "received_at",
    "fraud_reports": "reported_at",
    "score_log": "log_date",
}


def stream_merge_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the feed in batches and return each transaction's latest valid delivery."""
    return _replay_sources(
        spark, data_dir, ingest.follow_feed, ["tx_feed"], "transactions"
    )


def stream_match_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay reports and transactions as streams, joining each report to its transaction."""
    sources = ["tx_history", "fraud_reports"]
    return _replay_sources(spark, data_dir, ingest.follow_reports, sources, "matches")


def stream_history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every transaction's history features, corrected for late-arriving batches."""
    history = _replay_sources(
        spark, data_dir, features.follow_history, ["tx_history"], "history"
    )
    return history.drop("tx_datetime")


def stream_feature_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current features of every customer and terminal, updated with each batch."""
    return _replay_sources(
        spark, data_dir, features.follow_snapshot, ["tx_history"], "snapshot"
    )


def stream_rolling_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's metrics over sliding seven-day windows as the score log arrives."""
    return _replay_sources(
        spark, data_dir, monitoring.follow_metrics, ["score_log"], "metrics"
    )


def score_request_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every incoming request without history, using a newly trained model."""
    job = partial(scoring.answer_cold, model_path=train_and_save_model(spark, data_dir))
    return _replay_sources(spark, data_dir, job, ["scoring_requests"], "verdicts")


def stream_score_with_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each incoming request once, using the history's published snapshot and id encodings."""
    history_path = table_path(data_dir, "tx_history")
    snapshot_path = create_scratch_folder(spark, "snapshot")
    codes_path = create_scratch_folder(spark, "codes")
    concurrently(
        spark,
        lambda: publish_snapshot(spark, history_path, snapshot_path),
        lambda: save_codes(spark, history_path, codes_path),
    )
    job = partial(
        scoring.answer_from_snapshot,
        model_path=table_path(data_dir, "model_trees"),
        snapshot_path=snapshot_path,
        codes_path=codes_path,
    )
    return _replay_sources(spark, data_dir, job, ["scoring_requests"], "verdicts")


def stream_live_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each request once, with point-in-time features from the data that had arrived by then.

    A transaction's arrival time comes from ``tx_arrivals``, defaulting to the end of its batch date.
    """
    model_path = table_path(data_dir, "model_trees")
    codes_path = create_scratch_folder(spark, "codes")
    save_codes(spark, table_path(data_dir, "tx_history"), codes_path)
    job = partial(scoring.answer_live, model_path=model_path, codes_path=codes_path)
    transactions = (
        table(spark, data_dir, "tx_history")
        .join(table(spark, data_dir, "tx_arrivals"), "transaction_id", "left")
        .withColumn(
            "arrived_at", expr("coalesce(arrived_at, (batch_date + 1)::timestamp_ntz)")
        )
    )
    requests, reports = _load_sources(
        spark, data_dir, ["scoring_requests", "fraud_reports"]
    )
    return _run_stream_job(
        spark, job, [requests, (transactions, "arrived_at"), reports], "verdicts"
    )


def _load_sources(
    spark: SparkSession, data_dir: str, names: list[str]
) -> list[tuple[DataFrame, str]]:
    return [(table(spark, data_dir, name), _ARRIVAL_COLUMNS[name]) for name in names]


def _replay_sources(
    spark: SparkSession,
    data_dir: str,
    job: Callable[..., StreamingQuery],
    sources: list[str],
    result: str,
) -> DataFrame:
    return _run_stream_job(spark, job, _load_sources(spark, data_dir, sources), result)


def _run_stream_job(
    spark: SparkSession,
    job: Callable[..., StreamingQuery],
    sources: list[tuple[DataFrame, str]],
    result: str,
) -> DataFrame:
    """Replay ``sources`` through a streaming job and read its output table ``result``.

    The job receives the session followed by one inbox per source as positional arguments.
    """
    work_dir = create_scratch_folder(spark, "stream")
    replay_sources = [
        ReplaySource(*source, f"{work_dir}/inbox-{index}")
        for index, source in enumerate(sources)
    ]
    inboxes = [replay_source.inbox for replay_source in replay_sources]
    replay(
        partial(job, spark, *inboxes, output_path=f"{work_dir}/output"), *replay_sources
    )
    return StoredTable(spark, f"{work_dir}/output/{result}").read()
