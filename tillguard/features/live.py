"""Point-in-time features for requests, using only the data available when each was received."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, greatest, lit

from tillguard.features.id_codes import IdCodes
from tillguard.features.keys import AMOUNT_WINDOW, FRAUD_WINDOW, KEY_COLUMNS, TERMINAL
from tillguard.features.requests import per_request
from tillguard.functions.times import epoch_micros, to_micros
from tillguard.functions.values import finite_or_null
from tillguard.operators.as_known import point_in_time_aggregates
from tillguard.operators.joins import lookup
from tillguard.sources.reports import get_verdict_changes
from tillguard.storage.scratch import materialize

_ALWAYS, _FOREVER = -(2**62), 2**62


def compute_point_in_time_features(
    requests: DataFrame, payments: DataFrame, reports: DataFrame, codes: IdCodes
) -> DataFrame:
    """Return one feature row per request. ``requests`` and ``payments`` must be exploded by key.

    A request's history contains the payments that were made before it and arrived at or before its
    ``received_at``. Labels of recent payments are not yet known, so frauds are counted from the
    reports in effect at that time. A payment with a null ``arrived_at`` is treated as always
    available, and a request with a null ``received_at`` has no arrival cutoff.
    """
    probes = requests.filter("key_id IS NOT NULL").select(
        "request_id",
        *KEY_COLUMNS,
        lit(_ALWAYS).alias("after"),
        epoch_micros("tx_datetime").alias("before"),
        coalesce(epoch_micros("received_at"), lit(_FOREVER)).alias("as_of"),
    )
    payment_events = payments.select(
        *KEY_COLUMNS,
        "transaction_id",
        epoch_micros("tx_datetime").alias("at"),
        coalesce(epoch_micros("arrived_at"), lit(_ALWAYS)).alias("known_at"),
        finite_or_null("tx_amount").alias("value"),
    )
    anchors = materialize(point_in_time_aggregates(payment_events, probes, KEY_COLUMNS))
    amount_probes, fraud_probes = (
        anchors.withColumn("after", col("last_at") - to_micros(period)).select(
            *probes.columns
        )
        for period in (AMOUNT_WINDOW, FRAUD_WINDOW)
    )
    join_keys = ["request_id", "key_kind"]
    amount_stats = point_in_time_aggregates(
        payment_events, amount_probes, KEY_COLUMNS
    ).selectExpr(
        *join_keys,
        "count AS tx_count_7d",
        "try_divide(sum, count) AS avg_amt_7d",
        "max AS max_amt_7d",
        "min AS min_amt_7d",
    )
    fraud_stats = point_in_time_aggregates(
        _build_fraud_events(payment_events, reports), fraud_probes, KEY_COLUMNS
    )
    encoded_requests = lookup(
        requests, codes.stacked(), KEY_COLUMNS, spread_by="request_id"
    )
    return per_request(
        encoded_requests.join(amount_stats, join_keys, "left").join(
            fraud_stats.selectExpr(*join_keys, "sum AS fraud_count_28d"),
            join_keys,
            "left",
        )
    )


def _build_fraud_events(payment_events: DataFrame, reports: DataFrame) -> DataFrame:
    """Build one event per verdict change, timestamped at its payment.

    ``known_at`` is the later of the payment's arrival time and the report time.
    """
    terminal_payments = payment_events.filter(col("key_kind") == TERMINAL.name)
    matched_reports = materialize(
        reports.join(terminal_payments, "transaction_id", "left_semi")
    )
    return materialize(
        terminal_payments.join(
            get_verdict_changes(matched_reports), "transaction_id"
        ).withColumns(
            {
                "known_at": greatest("known_at", epoch_micros("reported_at")),
                "value": col("change").cast("double"),
            }
        )
    )
