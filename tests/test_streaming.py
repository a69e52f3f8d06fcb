"""Tests for streaming jobs with restarts, duplicates and out-of-order data."""

import math
import re
from datetime import datetime, time, timedelta
from functools import partial
from operator import attrgetter
from pathlib import Path
from random import Random
from shutil import copytree
from statistics import fmean

import pytest

from tests.comparing import assert_matches_sql, assert_same_rows
from tests.stopping import stopped_before_publishing
from tests.untidy_data import START, read_rows, write_parquet
from tillguard import settings
from tillguard.errors import InputError, ModelNotFoundError
from tillguard.jobs.features import publish_snapshot, save_codes
from tillguard.plans import streams
from tillguard.plans.data_folder import TABLES, table_path
from tillguard.plans.sql import build_statement
from tillguard.schema import HISTORY_FEATURES
from tillguard.storage import stored_table
from tillguard.storage.stored_table import StoredTable
from tillguard.streaming import features, ingest, monitoring, scoring


@pytest.fixture
def run_with_a_stop(spark, untidy_data, tmp_path):
    """Run a job on two interleaved batches, failing the second before a commit and restarting."""

    def run(job, sources, stop_at, result_table):
        input_dirs = [f"{tmp_path}/{name}" for name in sources]
        start_query = partial(job, spark, *input_dirs, output_path=f"{tmp_path}/output")
        for batch_id in range(2):
            for name in sources:
                rows = read_rows(untidy_data, name)[batch_id::2]
                write_parquet(
                    tmp_path / name / f"{batch_id}.parquet", rows, TABLES[name]
                )
            if batch_id:
                with stopped_before_publishing(stop_at):
                    start_query().awaitTermination()
            start_query().awaitTermination()
        return StoredTable(spark, f"{tmp_path}/output/{result_table}").read()

    return run


@pytest.fixture
def published(spark, untidy_data, tmp_path):
    """Return the paths of the model and ID encodings required by the scoring streams."""
    save_codes(spark, table_path(untidy_data, "tx_history"), f"{tmp_path}/codes")
    return {
        "model_path": table_path(untidy_data, "model_trees"),
        "codes_path": f"{tmp_path}/codes",
    }


def test_older_record_does_not_overwrite_newer_record(run_with_a_stop, untidy_data):
    merged_df = run_with_a_stop(
        ingest.follow_feed, ["tx_feed"], "quarantine", "transactions"
    )
    assert_matches_sql(merged_df, build_statement("stream_merge_feed"), untidy_data)


@pytest.mark.parametrize("stop_at", ["matches", "reports"])
def test_reports_join_exactly_once_in_any_arrival_order(
    run_with_a_stop, untidy_data, stop_at
):
    sources = ["tx_history", "fraud_reports"]
    matches_df = run_with_a_stop(ingest.follow_reports, sources, stop_at, "matches")
    assert_matches_sql(matches_df, build_statement("stream_match_reports"), untidy_data)


def test_late_transactions_update_existing_features(run_with_a_stop, untidy_data):
    history_df = run_with_a_stop(
        features.follow_history, ["tx_history"], "history", "history"
    )
    expected_sql = build_statement("stream_history_features")
    assert_matches_sql(history_df.drop("tx_datetime"), expected_sql, untidy_data)


def test_pruning_does_not_change_snapshot(run_with_a_stop, untidy_data, monkeypatch):
    monkeypatch.setattr(stored_table, "_MERGE_EVERY_CHANGES", 1)
    snapshot_df = run_with_a_stop(
        features.follow_snapshot, ["tx_history"], "snapshot", "snapshot"
    )
    assert_matches_sql(snapshot_df, build_statement("feature_snapshot"), untidy_data)


def test_scores_are_deduplicated_across_batches(run_with_a_stop, untidy_data):
    metrics_df = run_with_a_stop(
        monitoring.follow_metrics, ["score_log"], "counted", "metrics"
    )
    assert_matches_sql(
        metrics_df, build_statement("stream_rolling_metrics"), untidy_data
    )


def test_retried_requests_are_scored_once(
    spark, run_with_a_stop, untidy_data, published, tmp_path
):
    publish_snapshot(
        spark, table_path(untidy_data, "tx_history"), f"{tmp_path}/snapshot"
    )
    job = partial(
        scoring.answer_from_snapshot, snapshot_path=f"{tmp_path}/snapshot", **published
    )
    scored_df = run_with_a_stop(job, ["scoring_requests"], "untimed", "verdicts")
    assert_matches_sql(
        scored_df, build_statement("stream_score_with_snapshot"), untidy_data
    )


def expected_live_features(request, history, reports):
    """Compute a request's six history features by brute force from the rows received so far."""
    _, event_time, _, customer_id, terminal_id, received_at = request

    def get_window_rows(raw_id, prefix, column, days):
        id_match = re.fullmatch(rf"{prefix}(0|[1-9][0-9]*)", raw_id or "")
        entity_rows = [
            row for row in history if id_match and row[column] == int(id_match[1])
        ]
        prior_rows = [row for row in entity_rows if row.tx_datetime < event_time]
        window_end = max((row.tx_datetime for row in prior_rows), default=None)
        return [
            row
            for row in prior_rows
            if window_end - row.tx_datetime < timedelta(days=days)
        ]

    def get_finite_amounts(rows):
        non_null_amounts = [row.tx_amount for row in rows if row.tx_amount is not None]
        return list(filter(math.isfinite, non_null_amounts))

    latest_verdicts = {
        report.transaction_id: report.verdict
        for report in sorted(reports, key=attrgetter("reported_at", "report_id"))
        if report.verdict is not None and report.reported_at <= received_at
    }
    customer_amounts = get_finite_amounts(
        get_window_rows(customer_id, "C_", "customer_id", 7)
    )
    terminal_amounts = get_finite_amounts(
        get_window_rows(terminal_id, "T_", "terminal_id", 7)
    )
    terminal_rows_28d = get_window_rows(terminal_id, "T_", "terminal_id", 28)
    return (
        fmean(customer_amounts or [0]),
        fmean(terminal_amounts or [0]),
        float(len(customer_amounts)),
        max(customer_amounts, default=0.0),
        min(customer_amounts, default=0.0),
        float(
            sum(latest_verdicts.get(row.transaction_id, 0) for row in terminal_rows_28d)
        ),
    )


def test_live_scoring_uses_only_data_received_so_far(
    run_with_a_stop, untidy_data, published
):
    sources = ["scoring_requests", "tx_history", "fraud_reports"]
    requests, history, reports = (read_rows(untidy_data, name) for name in sources)
    expected = {}
    for batch_id, received in enumerate(
        [(history[::2], reports[::2]), (history, reports)]
    ):
        for request in requests[batch_id::2]:
            if request.tx_datetime and request.request_id not in expected:
                expected[request.request_id] = (
                    request.request_id,
                    *expected_live_features(request, *received),
                )

    job = partial(scoring.answer_live, **published)
    scored_df = run_with_a_stop(job, sources, "reports", "verdicts")
    assert_same_rows(
        scored_df.select("request_id", *HISTORY_FEATURES), expected.values()
    )
    assert scored_df.filter("is_flagged <> (fraud_probability > 0.5)").isEmpty()


def test_backlog_is_scored_as_of_arrival_time(spark, untidy_data, tmp_path):
    names = ["scoring_requests", "tx_history", "fraud_reports", "model_trees"]
    requests, history, reports, _ = tables = [
        read_rows(untidy_data, name) for name in names
    ]
    rng = Random(1)
    delays = [timedelta(seconds=2), timedelta(seconds=3), timedelta(days=20)]
    arrivals = {
        row.transaction_id: row.tx_datetime + rng.choice(delays) for row in history[50:]
    }
    for name, rows in zip(
        [*names, "tx_arrivals"], [*tables, arrivals.items()], strict=True
    ):
        write_parquet(table_path(str(tmp_path), name), rows, TABLES[name])
    for row in history[:50]:
        arrivals[row.transaction_id] = datetime.combine(
            row.batch_date + timedelta(days=1), time()
        )

    expected = []
    for request in {
        row.request_id: row for row in requests if row.tx_datetime
    }.values():
        received = [
            row
            for row in history
            if arrivals[row.transaction_id] <= request.received_at
        ]
        expected.append(
            (request.request_id, *expected_live_features(request, received, reports))
        )
    scored_df = streams.stream_live_scoring(spark, str(tmp_path))
    assert_same_rows(scored_df.select("request_id", *HISTORY_FEATURES), expected)


def test_stream_fails_if_checkpoint_is_lost_after_first_batch(
    spark, untidy_data, tmp_path
):
    name = "scoring_requests"
    model_path = table_path(untidy_data, "model_trees")
    write_parquet(tmp_path / "in/0.parquet", read_rows(untidy_data, name), TABLES[name])
    start_query = partial(scoring.answer_cold, spark, f"{tmp_path}/in", model_path)
    start_query(f"{tmp_path}/out").awaitTermination()
    copytree(tmp_path / "out/verdicts", tmp_path / "restored/verdicts")
    with pytest.raises(Exception, match="checkpoint lost"):
        start_query(f"{tmp_path}/restored").awaitTermination()


def test_backlog_is_processed_in_bounded_batches(
    spark, untidy_data, configure, tmp_path
):
    configure(settings.MAX_BATCH_BYTES, 1)
    for batch_id in range(3):
        rows = read_rows(untidy_data, "tx_feed")[batch_id::3]
        write_parquet(tmp_path / f"in/{batch_id}.parquet", rows, TABLES["tx_feed"])
    ingest.follow_feed(spark, f"{tmp_path}/in", f"{tmp_path}/out").awaitTermination()
    assert (tmp_path / "out/_checkpoint/commits/2").exists()
    merged_df = StoredTable(spark, f"{tmp_path}/out/transactions").read()
    assert_matches_sql(merged_df, build_statement("stream_merge_feed"), untidy_data)


def test_running_stream_retains_state_from_batches_without_requests(
    spark, published, tmp_path
):
    def at_hour(offset):
        return START + timedelta(hours=offset)

    # Synthetic events for one terminal: a request, a payment and its fraud report, another request.
    batches = [
        {"scoring_requests": (1, at_hour(1), 9.0, "C_1", "T_1", at_hour(1))},
        {
            "tx_history": (5, at_hour(2), 1, 1, 40.0, 0, None),
            "fraud_reports": (8, 5, at_hour(3), 1),
        },
        {"scoring_requests": (2, at_hour(4), 9.0, "C_1", "T_1", at_hour(4))},
    ]
    input_dirs = [
        tmp_path / name for name in ("scoring_requests", "tx_history", "fraud_reports")
    ]
    for input_dir in input_dirs:
        input_dir.mkdir()
    query = scoring.answer_live(
        spark,
        *map(str, input_dirs),
        output_path=f"{tmp_path}/output",
        every_seconds=1,
        **published,
    )
    try:
        for batch_id, batch in enumerate(batches):
            for name, row in batch.items():
                staged_file = Path(
                    write_parquet(tmp_path / "draft", [row], TABLES[name])
                )
                staged_file.rename(tmp_path / name / f"{batch_id}.parquet")
            query.processAllAvailable()
    finally:
        query.stop()
    scored_df = StoredTable(spark, f"{tmp_path}/output/verdicts").read()
    assert_same_rows(
        scored_df.select("request_id", "cust_avg_amt_7d", "term_fraud_count_28d"),
        [(1, 0.0, 0.0), (2, 40.0, 1.0)],
    )


def test_stream_raises_on_missing_input_dir_or_model(spark, tmp_path):
    with pytest.raises(InputError, match="inbox"):
        ingest.follow_feed(spark, f"{tmp_path}/nowhere", f"{tmp_path}/output")
    with pytest.raises(ModelNotFoundError):
        scoring.answer_cold(
            spark, str(tmp_path), f"{tmp_path}/nowhere", f"{tmp_path}/output"
        )
