"""Fraud pattern analysis: terminal episodes, frauds linked across keys and reporting delays."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, explode, expr, lit, when

from tillguard.features.keys import CUSTOMER, TERMINAL, KeyKind
from tillguard.functions.values import finite_or_null, is_fraud, zero_if_null
from tillguard.operators.components import connected_components
from tillguard.operators.joins import salted_join
from tillguard.operators.spells import Episodes
from tillguard.session import concurrently
from tillguard.storage.scratch import materialize


def find_terminal_fraud_episodes(transactions: DataFrame) -> DataFrame:
    """Sessionize each terminal's frauds with a 28-day gap and summarize exposure per episode."""
    return (
        Episodes(transactions.filter(is_fraud()), TERMINAL.id_column, TERMINAL.reach)
        .rows_within(transactions)
        .withColumnsRenamed(
            {"spell_start": "first_fraud_at", "spell_end": "last_fraud_at"}
        )
        .groupBy("terminal_id", "first_fraud_at", "last_fraud_at")
        .agg(
            count_if(is_fraud()).alias("frauds"),
            zero_if_null(F.sum(when(is_fraud(), finite_or_null("tx_amount")))).alias(
                "fraud_amount"
            ),
            expr("count(*) AS transactions"),
            expr("count(DISTINCT customer_id) AS exposed_customers"),
        )
    )


def compute_reporting_delays(
    transactions: DataFrame,
    reports: DataFrame,
    wait_days: Sequence[int] = (1, 3, 7, 14, 28, 56),
) -> DataFrame:
    """Compute the monthly fraction of frauds with a reporting delay below each of ``wait_days``.

    This measures label maturity: how long it takes until labels are complete enough for training.
    """
    first_reports = (
        reports.filter("verdict = 1")
        .groupBy("transaction_id")
        .agg(expr("min(reported_at) AS reported_at"))
    )
    return (
        transactions.filter(is_fraud())
        .join(first_reports, "transaction_id", "left")
        .withColumn("wait_days", explode(lit(list(wait_days))))
        .groupBy(expr("trunc(date(tx_datetime), 'month') AS month_start"), "wait_days")
        .agg(
            expr("count(*) AS frauds"),
            expr(
                "count_if(reported_at < tx_datetime + make_dt_interval(wait_days)) AS reported"
            ),
        )
        .withColumn("reported_share", expr("reported / frauds"))
    )


def group_linked_frauds(transactions: DataFrame) -> DataFrame:
    """Group frauds into connected components, each identified by its smallest transaction id.

    Two frauds are linked if they share a customer within 7 days or a terminal within 28 days. All
    frauds in an episode are connected, so each gets one edge to the episode's smallest id instead
    of pairwise edges.
    """
    frauds = transactions.filter(is_fraud())

    def build_edges(kind: KeyKind) -> DataFrame:
        episode_frauds = Episodes(frauds, kind.id_column, kind.reach).rows_within(
            frauds
        )
        return episode_frauds.select("transaction_id", "spell_id")

    customer_edges, terminal_edges = concurrently(
        frauds.sparkSession,
        partial(build_edges, CUSTOMER),
        partial(build_edges, TERMINAL),
    )
    null_key_frauds = frauds.filter("customer_id IS NULL AND terminal_id IS NULL")
    edges = (
        customer_edges.union(terminal_edges)
        .union(
            null_key_frauds.selectExpr("transaction_id", "transaction_id AS spell_id")
        )
        .toDF("a", "b")
    )
    components = materialize(connected_components(edges.repartition("a")))
    groups = components.groupBy("component").agg(
        expr("min(node) AS group_id"), expr("count(*) AS group_size")
    )
    return salted_join(components, groups, ["component"], spread_by="node").selectExpr(
        "node AS transaction_id", "group_id", "group_size"
    )
