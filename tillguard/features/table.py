"""The feature table used for model training and evaluation."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from tillguard.features.history import TransactionHistory
from tillguard.features.id_codes import IdCodes
from tillguard.functions.times import calendar_fields
from tillguard.functions.values import finite_or_null, zero_if_null
from tillguard.schema import FEATURES, LABEL, TRANSACTIONS

FEATURE_TABLE_COLUMNS = ("transaction_id", "tx_date", *FEATURES, LABEL)


@dataclass(frozen=True)
class FeatureTable:
    """Transactions with the eleven features and a binary label, plus the codes used for their ids."""

    rows: DataFrame
    codes: IdCodes


def build_feature_table(
    transactions: DataFrame, codes: IdCodes | None = None
) -> FeatureTable:
    """Add the features to every transaction. Missing values become 0; other columns pass through.

    New id codes are generated unless ``codes`` is provided, for example from a saved model.
    """
    history = TransactionHistory(transactions)
    codes = codes or history.fresh_codes()
    return FeatureTable(with_payment_features(history.features(codes)), codes)


def build_model_features(
    transactions: DataFrame, codes: IdCodes | None = None
) -> DataFrame:
    """Return only the id, date, features and label of every transaction."""
    features = build_feature_table(transactions.select(*TRANSACTIONS.names), codes).rows
    return features.select(*FEATURE_TABLE_COLUMNS)


def build_unencoded_features(transactions: DataFrame) -> DataFrame:
    """Build all features except the two id codes, which require extra passes over the data."""
    return with_payment_features(
        TransactionHistory(transactions.select(*TRANSACTIONS.names)).features()
    )


def with_payment_features(payments: DataFrame) -> DataFrame:
    """Add the row-level features: the cleaned amount and the calendar fields."""
    return payments.withColumns(
        {"tx_amount": zero_if_null(finite_or_null("tx_amount")), **calendar_fields()}
    )
