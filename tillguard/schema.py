"""Input table schemas and the model's feature and label column names."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

LABEL = "tx_fraud"

# Model inputs. A feature's position here is its index in the feature vector.
FEATURES = (
    "tx_amount",
    "cust_avg_amt_7d",
    "term_avg_amt_7d",
    "cust_tx_count_7d",
    "cust_max_amt_7d",
    "cust_min_amt_7d",
    "term_fraud_count_28d",
    "tx_day_of_week",
    "tx_hour_of_day",
    "customer_id_enc",
    "terminal_id_enc",
)
HISTORY_FEATURES = FEATURES[1:7]


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


TRANSACTIONS = _build_schema(
    transaction_id=LongType(),
    tx_datetime=TimestampNTZType(),
    customer_id=LongType(),
    terminal_id=LongType(),
    tx_amount=DoubleType(),
    tx_fraud=IntegerType(),
)

LOADED_TRANSACTIONS = StructType([*TRANSACTIONS, StructField("batch_date", DateType())])

ARRIVED_TRANSACTIONS = StructType(
    [*TRANSACTIONS, StructField("arrived_at", TimestampNTZType())]
)

ARRIVALS = _build_schema(transaction_id=LongType(), arrived_at=TimestampNTZType())

KEY_IDS = _build_schema(customer_id=LongType(), terminal_id=LongType())

FEED = _build_schema(
    delivery_id=LongType(),
    delivered_at=TimestampNTZType(),
    transaction_id=LongType(),
    tx_datetime=StringType(),
    customer_id=LongType(),
    terminal_id=LongType(),
    tx_amount=DoubleType(),
    tx_fraud=IntegerType(),
)

BATCH_FILES = _build_schema(file_name=StringType(), content=BinaryType())

REQUESTS = _build_schema(
    request_id=LongType(),
    tx_datetime=TimestampNTZType(),
    tx_amount=DoubleType(),
    customer_id=StringType(),
    terminal_id=StringType(),
)

RECEIVED_REQUESTS = StructType(
    [*REQUESTS, StructField("received_at", TimestampNTZType())]
)

REQUEST_LINES = _build_schema(line_id=LongType(), body=StringType())

REPORTS = _build_schema(
    report_id=LongType(),
    transaction_id=LongType(),
    reported_at=TimestampNTZType(),
    verdict=IntegerType(),
)

SCORE_LOG = _build_schema(
    transaction_id=LongType(),
    model_name=StringType(),
    tx_datetime=TimestampNTZType(),
    customer_id=LongType(),
    terminal_id=LongType(),
    tx_amount=DoubleType(),
    tx_fraud=IntegerType(),
    score=DoubleType(),
    log_date=DateType(),
)

MODEL_TREES = _build_schema(
    tree_id=LongType(),
    model_version=IntegerType(),
    tree_index=IntegerType(),
    split_slot=ArrayType(IntegerType()),
    threshold=ArrayType(DoubleType()),
    left_child=ArrayType(IntegerType()),
    right_child=ArrayType(IntegerType()),
    leaf_value=ArrayType(DoubleType()),
)


def with_id_type(schema: StructType, string_ids: bool) -> StructType:
    """Return ``schema``, with customer and terminal ids as strings if ``string_ids`` is set."""
    overrides = dict.fromkeys(KEY_IDS.names if string_ids else (), StringType())
    return _build_schema(
        **{field.name: overrides.get(field.name, field.dataType) for field in schema}
    )
