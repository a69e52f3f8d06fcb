"""Streaming jobs that score requests. Each appends to the ``verdicts`` and ``untimed`` tables.

Ids are encoded using the codes saved with the model or, if ``codes_path`` is given, the codes
stored there at the start of each micro-batch.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr
from pyspark.sql.streaming import StreamingQuery

from tillguard.errors import InputError
from tillguard.features import requests as request_features
from tillguard.features.history import explode_payments_by_key
from tillguard.features.id_codes import IdCodes
from tillguard.features.keys import KEY_COLUMNS, TERMINAL
from tillguard.features.live import compute_point_in_time_features
from tillguard.functions.metrics import DEFAULT_THRESHOLD
from tillguard.jobs.scoring import VERDICT, cold_start_verdicts
from tillguard.models.store import load_model, saved_codes
from tillguard.models.training import with_predictions
from tillguard.operators.narrow_rows import batches_by_count
from tillguard.schema import (
    ARRIVED_TRANSACTIONS,
    FEATURES,
    RECEIVED_REQUESTS,
    REPORTS,
    REQUESTS,
    with_id_type,
)
from tillguard.session import concurrently
from tillguard.storage.layouts import partition_by_key
from tillguard.storage.stored_table import StoredTable
from tillguard.streaming.batches import (
    MicroBatch,
    read_inbox_stream,
    for_each_batch,
    union_streams,
)
from tillguard.streaming.payments import recall, store_payments


def answer_cold(
    spark: SparkSession,
    inbox: str,
    model_path: str,
    output_path: str,
    threshold: float = DEFAULT_THRESHOLD,
    every_seconds: int | None = None,
) -> StreamingQuery:
    """Score every incoming request, including duplicates, without any history (cold start)."""
    model = load_model(spark, model_path)

    def score_batch(batch: MicroBatch) -> None:
        with batches_by_count(batch.rows):
            _write_scoring_results(
                batch, batch.rows, cold_start_verdicts(model, batch.rows, threshold)
            )

    return for_each_batch(
        read_inbox_stream(spark, inbox, REQUESTS),
        score_batch,
        output_path,
        every_seconds,
    )


def answer_from_snapshot(
    spark: SparkSession,
    inbox: str,
    model_path: str,
    snapshot_path: str,
    output_path: str,
    codes_path: str | None = None,
    threshold: float = DEFAULT_THRESHOLD,
    every_seconds: int | None = None,
) -> StreamingQuery:
    """Score each request exactly once, using the latest feature snapshot at processing time."""
    model = load_model(spark, model_path)
    load_codes = _make_id_codes_loader(spark, model_path, codes_path)

    def score_batch(batch: MicroBatch) -> None:
        requests = _filter_unscored_requests(batch, batch.rows)
        codes = load_codes()
        keyed_requests = request_features.requests_by_key(requests, codes)
        snapshot = StoredTable(batch.spark, snapshot_path).read_like(
            keyed_requests, KEY_COLUMNS
        )
        features = request_features.snapshot_features(
            requests, snapshot, codes.of_keys(keyed_requests)
        )
        verdicts = with_predictions(model, features, threshold).select(
            "request_id", *VERDICT
        )
        _write_scoring_results(batch, batch.rows, verdicts)

    return for_each_batch(
        read_inbox_stream(spark, inbox, REQUESTS),
        score_batch,
        output_path,
        every_seconds,
    )


def answer_live(
    spark: SparkSession,
    requests_inbox: str,
    transactions_inbox: str,
    reports_inbox: str,
    model_path: str,
    output_path: str,
    codes_path: str | None = None,
    threshold: float = DEFAULT_THRESHOLD,
    every_seconds: int | None = None,
    text_ids: bool = False,
) -> StreamingQuery:
    """Score each request exactly once, in its own micro-batch, using point-in-time features.

    Features use the earlier payments and the reports available as of the request's ``received_at``,
    based on their ``arrived_at`` and ``reported_at``. Processing a backlog therefore gives the same
    verdicts as scoring in real time. Files without those two arrival columns are treated as having
    arrived with their micro-batch. Features are stored with each verdict, because late-arriving
    data would change them.
    """
    model = load_model(spark, model_path)
    load_codes = _make_id_codes_loader(spark, model_path, codes_path)

    def score_batch(batch: MicroBatch) -> None:
        incoming_requests = batch.part("requests")
        requests, payments_table, reports = concurrently(
            batch.spark,
            lambda: _filter_unscored_requests(batch, incoming_requests),
            lambda: store_payments(
                batch, explode_payments_by_key(batch.part("transactions"), "arrived_at")
            ),
            lambda: batch.append(
                "reports",
                batch.part("reports"),
                partition_by_key(spark, "transaction_id"),
            ),
        )
        if batch.table("verdicts").exists() and incoming_requests.isEmpty():
            return
        features = _compute_online_features(
            requests, payments_table, reports, load_codes()
        )
        verdicts = with_predictions(model, features, threshold)
        _write_scoring_results(
            batch, incoming_requests, verdicts.select("request_id", *VERDICT, *FEATURES)
        )

    combined_stream = union_streams(
        requests=read_inbox_stream(spark, requests_inbox, RECEIVED_REQUESTS),
        transactions=read_inbox_stream(
            spark, transactions_inbox, with_id_type(ARRIVED_TRANSACTIONS, text_ids)
        ),
        reports=read_inbox_stream(spark, reports_inbox, REPORTS),
    )
    return for_each_batch(combined_stream, score_batch, output_path, every_seconds)


def _make_id_codes_loader(
    spark: SparkSession, model_path: str, codes_path: str | None
) -> Callable[[], IdCodes]:
    if codes_path:
        return lambda: IdCodes.load(spark, codes_path)
    model_codes = saved_codes(spark, model_path)
    if model_codes is None:
        raise InputError(
            f"The model at {model_path} has no id codes, so a codes path is needed."
        )
    return lambda: model_codes


def _compute_online_features(
    requests: DataFrame,
    payments_table: StoredTable,
    reports: StoredTable,
    codes: IdCodes,
) -> DataFrame:
    keyed_requests = request_features.requests_by_key(requests, codes, "received_at")
    affected_keys = keyed_requests.groupBy(*KEY_COLUMNS).agg(
        expr("min(tx_datetime) AS since"), expr("min(received_at) AS first_received")
    )
    payment_history = recall(
        payments_table,
        affected_keys,
        is_known="(arrived_at > first_received) IS NOT TRUE",
    )
    terminal_payments = payment_history.filter(col("key_kind") == TERMINAL.name)
    candidate_reports = reports.read_like(terminal_payments, ["transaction_id"])
    return compute_point_in_time_features(
        keyed_requests,
        payment_history,
        candidate_reports,
        codes.of_keys(keyed_requests),
    )


def _filter_unscored_requests(batch: MicroBatch, requests: DataFrame) -> DataFrame:
    return batch.unseen(request_features.timed(requests), "verdicts", ["request_id"])


def _write_scoring_results(
    batch: MicroBatch, requests: DataFrame, verdicts: DataFrame
) -> None:
    def quarantine_untimed() -> None:
        untimed_requests = request_features.untimed(requests)
        if not (batch.table("untimed").exists() and untimed_requests.isEmpty()):
            batch.append("untimed", untimed_requests)

    concurrently(
        batch.spark,
        quarantine_untimed,
        lambda: batch.append(
            "verdicts", verdicts, partition_by_key(batch.spark, "request_id")
        ),
    )
