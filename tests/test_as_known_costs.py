"""Test the shuffle cost of point-in-time aggregation, using synthetic events."""

from tests.measuring import measure_row_metrics
from tillguard.operators import as_known


def test_low_volume_keys_are_not_replicated_as_table_grows(spark, monkeypatch):
    monkeypatch.setattr(as_known, "_PART_ROWS", 400)
    ids_df = spark.range(8000, numPartitions=2)
    results = []
    events_df = ids_df.selectExpr(
        "id DIV 4 AS shop", "id AS at", "id AS known_at", "1D AS value"
    )
    probes_df = ids_df.selectExpr(
        "id DIV 4 AS shop", "-1L AS after", "id + 1 AS before", "id AS as_of"
    )

    def collect_aggregates():
        results.extend(
            as_known.point_in_time_aggregates(events_df, probes_df, ["shop"]).collect()
        )

    assert measure_row_metrics(spark, collect_aggregates)["shuffled"] < 3.5 * 8000
    assert {row.as_of: row["sum"] for row in results} == {
        n: n % 4 + 1 for n in range(8000)
    }
