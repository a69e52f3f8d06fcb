"""Feature table statistics: distributions, fraud rates and drift."""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, expr, first, get, lit

from tillguard.operators.scan import running_totals
from tillguard.schema import FEATURES, LABEL
from tillguard.storage.scratch import materialize, stage_table

LARGE_AMOUNT = 220

_DISCRETE_FEATURES = (
    "tx_day_of_week",
    "tx_hour_of_day",
    "cust_tx_count_7d",
    "term_fraud_count_28d",
)
_SKETCH_ACCURACY = 4_000
_DRIFT_BINS = 10


def profile_features(features: DataFrame) -> DataFrame:
    """Compute summary statistics and zero counts for each feature and class."""
    return (
        _by_slot(features, LABEL)
        .groupBy("slot", LABEL)
        .agg(
            expr("count(*) AS transactions"),
            expr("count_if(value = 0) AS zero_rows"),
            expr("min(value) AS min_value"),
            expr("max(value) AS max_value"),
            expr("avg(value) AS mean_value"),
            expr("stddev_pop(value) AS std_value"),
        )
        .transform(_with_feature_names)
    )


def compute_quantiles(
    features: DataFrame, percentiles: Sequence[int] = (1, 5, 25, 50, 75, 95, 99)
) -> DataFrame:
    """Compute approximate percentiles for each feature and class, with rank error below 0.1%."""
    quantiles_sql = ", ".join(f"{percentile / 100}D" for percentile in percentiles)
    estimate_sql = (
        f"approx_percentile(value, array({quantiles_sql}), {_SKETCH_ACCURACY})"
    )
    return (
        _by_slot(features, LABEL)
        .groupBy("slot", LABEL)
        .agg(expr("count(*) AS transactions"), expr(f"{estimate_sql} AS estimate"))
        .withColumn("pct", lit(list(percentiles)))
        .selectExpr("slot", LABEL, "transactions", "inline(arrays_zip(pct, estimate))")
        .select("slot", LABEL, "pct", "transactions", "estimate")
        .transform(_with_feature_names)
    )


def compute_fraud_rates(features: DataFrame) -> DataFrame:
    """Compute fraud rates by weekday, hour, activity, recent fraud count and large-amount flag."""
    discrete_features = features.selectExpr(
        LABEL,
        *(f"bigint({name}) AS {name}" for name in _DISCRETE_FEATURES),
        f"bigint(tx_amount > {LARGE_AMOUNT}) AS amount_over_{LARGE_AMOUNT}",
    )
    return (
        discrete_features.unpivot(LABEL, None, "feature", "feature_value")
        .groupBy("feature", "feature_value")
        .agg(
            expr("count(*) AS transactions"),
            expr(f"sum({LABEL}) AS frauds"),
            expr(f"avg({LABEL}) AS fraud_rate"),
        )
    )


def compute_drift(features: DataFrame) -> DataFrame:
    """Compute each feature's monthly population stability index (PSI) against the first month.

    Bin edges are the exact deciles of the first month. Bin counts are smoothed by adding 0.5, so
    empty bins have a non-zero proportion. Values are rounded to six decimal places.
    """
    monthly_features = stage_table(
        features.selectExpr(
            "trunc(tx_date, 'month') AS month_start",
            *(f"rint({name} * 1e6) / 1e6 AS {name}" for name in FEATURES),
        )
    )
    edges = _compute_baseline_bin_edges(monthly_features)
    num_bins = lit([len(feature_edges) + 1 for feature_edges in edges])
    share_sql = "(coalesce(sizes[bin], 0) + 0.5D) / (transactions + 0.5D * bins)"
    terms = "zip_with(shares, baseline, (p, q) -> (p - q) * ln(p / q))"
    month_window = Window.partitionBy("slot").orderBy("month_start")
    return (
        _by_slot(monthly_features, "month_start")
        .groupBy("slot", "month_start", _bin_index(edges).alias("bin"))
        .count()
        .groupBy("slot", "month_start")
        .agg(
            expr("sum(count) AS transactions"),
            expr("map_from_entries(collect_list(struct(bin, count))) AS sizes"),
        )
        .withColumn("bins", get(num_bins, "slot"))
        .withColumn(
            "shares", expr(f"transform(sequence(0, bins - 1), bin -> {share_sql})")
        )
        .withColumn("baseline", first("shares").over(month_window))
        .withColumn(
            "stability_index",
            expr(f"aggregate({terms}, 0D, (sum, term) -> sum + term)"),
        )
        .select("slot", "month_start", "transactions", "bins", "stability_index")
        .transform(_with_feature_names)
    )


def _compute_baseline_bin_edges(monthly_features: DataFrame) -> list[list[float]]:
    """Return the distinct deciles of the first month, at most nine per feature."""
    edges = [[] for _ in FEATURES]
    baseline = (
        monthly_features.groupBy("month_start").count().orderBy("month_start").first()
    )
    if baseline is None:
        return edges
    first_month, row_count = baseline
    value_counts = materialize(
        _by_slot(monthly_features.filter(col("month_start") == first_month))
        .groupBy("slot", "value")
        .count()
    )
    ranks = (-(-decile * row_count // _DRIFT_BINS) for decile in range(1, _DRIFT_BINS))
    is_decile = " OR ".join(
        f"{rank} BETWEEN so_far - count + 1 AND so_far" for rank in ranks
    )
    cumulative_counts = running_totals(
        value_counts, ["slot"], ["value"], {"so_far": "count"}
    )
    for feature_index, value in (
        cumulative_counts.filter(is_decile).select("slot", "value").collect()
    ):
        edges[feature_index].append(value)
    return edges


def _bin_index(edges: list[list[float]]) -> Column:
    """Return the bin index: the number of the feature's bin edges strictly below ``value``."""
    edges_sql = f"from_json('{json.dumps(edges)}', 'array<array<double>>')"
    indicators = (
        f"IF(get({edges_sql}[slot], {i}) < value, 1, 0)" for i in range(_DRIFT_BINS - 1)
    )
    return expr(" + ".join(indicators))


def _by_slot(features: DataFrame, *id_columns: str) -> DataFrame:
    """Unpivot features to ``slot`` (an index, much cheaper to group by than a name) and ``value``."""
    return features.selectExpr(
        *id_columns, f"posexplode(array({', '.join(FEATURES)})) AS (slot, value)"
    )


def _with_feature_names(rows: DataFrame) -> DataFrame:
    feature_name = get(lit(list(FEATURES)), "slot")
    return rows.withColumn("slot", feature_name).withColumnRenamed("slot", "feature")
