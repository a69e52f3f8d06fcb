"""The customer and terminal entity keys, and the window statistics computed for each."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import explode, expr, lit

from tillguard.operators.sliding import Statistic
from tillguard.schema import LABEL

AMOUNT_WINDOW = timedelta(days=7)
FRAUD_WINDOW = timedelta(days=28)

KEY_COLUMNS = ("key_id", "key_kind")

STATISTICS = {
    "tx_count_7d": Statistic("count", "tx_amount", AMOUNT_WINDOW),
    "sum_amt_7d": Statistic("sum", "tx_amount", AMOUNT_WINDOW),
    "max_amt_7d": Statistic("max", "tx_amount", AMOUNT_WINDOW),
    "min_amt_7d": Statistic("min", "tx_amount", AMOUNT_WINDOW),
    "fraud_count_28d": Statistic("sum", LABEL, FRAUD_WINDOW),
}


@dataclass(frozen=True, eq=False)
class KeyKind:
    """An entity key type. ``features`` maps each of its model features to the source statistic."""

    name: str
    request_prefix: str
    features: Mapping[str, str]
    statistic_names: tuple[str, ...]

    @property
    def id_column(self) -> str:
        return f"{self.name}_id"

    @property
    def code_column(self) -> str:
        return f"{self.name}_id_enc"

    @property
    def statistics(self) -> dict[str, Statistic]:
        return {name: STATISTICS[name] for name in self.statistic_names}

    @property
    def reach(self) -> timedelta:
        """The longest lookback window among this key's features."""
        return max(statistic.period for statistic in self.statistics.values())


CUSTOMER = KeyKind(
    name="customer",
    request_prefix="C_",
    features={
        "cust_avg_amt_7d": "avg_amt_7d",
        "cust_tx_count_7d": "tx_count_7d",
        "cust_max_amt_7d": "max_amt_7d",
        "cust_min_amt_7d": "min_amt_7d",
    },
    statistic_names=("tx_count_7d", "sum_amt_7d", "max_amt_7d", "min_amt_7d"),
)
TERMINAL = KeyKind(
    name="terminal",
    request_prefix="T_",
    features={
        "term_avg_amt_7d": "avg_amt_7d",
        "term_fraud_count_28d": "fraud_count_28d",
    },
    statistic_names=("tx_count_7d", "sum_amt_7d", "fraud_count_28d"),
)
KEY_KINDS = (CUSTOMER, TERMINAL)


def common_id_type(id_types: Iterable[str]) -> str:
    """Return a SQL type that can hold both customer and terminal ids."""
    return "string" if "string" in id_types else "bigint"


def explode_by_key(df: DataFrame) -> DataFrame:
    """Explode to one row per key kind, replacing both id columns with ``key_kind`` and ``key_id``."""
    common_type = common_id_type(dict(df.dtypes)[kind.id_column] for kind in KEY_KINDS)
    cases = " ".join(
        f"WHEN '{kind.name}' THEN {common_type}({kind.id_column})" for kind in KEY_KINDS
    )
    return (
        df.withColumn("key_kind", explode(lit([kind.name for kind in KEY_KINDS])))
        .withColumn("key_id", expr(f"CASE key_kind {cases} END"))
        .drop(*(kind.id_column for kind in KEY_KINDS))
    )


def value_for_kind(kind: KeyKind, value_sql: str, alias: str) -> Column:
    """Return an aggregate that selects ``value_sql`` from a group's single row of this key kind."""
    return expr(f"max({value_sql}) FILTER (WHERE key_kind = '{kind.name}') AS {alias}")
