import io
import pickle
from datetime import date, datetime

import pandas as pd
import pytest
from pyspark.sql.types import StructType

from tests.comparing import assert_same_rows
from tests.untidy_data import write_parquet
from tillguard.errors import InputError
from tillguard.schema import LOADED_TRANSACTIONS, REQUEST_LINES, TRANSACTIONS
from tillguard.sources.tables import read_table
from tillguard.storage.stored_table import StoredTable

NOON = datetime(2024, 7, 8, 12)
PAYMENT = (1, NOON, 2, 3, 4.5, 1, date(2024, 7, 8))


def read_stored_table(spark, path):
    return StoredTable(spark, str(path)).read()


@pytest.fixture
def pickle_folder(tmp_path):
    """Create a directory of synthetic pickled batches, some deliberately corrupted."""
    batch_dir = tmp_path / "daily batches"
    (batch_dir / "old").mkdir(parents=True)
    typed_pdf = pd.DataFrame(
        {
            "TX_DATETIME": pd.to_datetime(["2024-03-10 02:30:00.123456789", None]),
            "CUSTOMER_ID": [2**53 + 1, 0],
            "TERMINAL_ID": [7.0, None],
            "TX_AMOUNT": [1.5, float("nan")],
            "TX_FRAUD": [1, 0],
        }
    )
    string_times_pdf = pd.DataFrame(
        {
            "ENTRY_MODE": "chip",
            "TX_AMOUNT": [1, 2, 3, 4],
            "CUSTOMER_ID": pd.array([2**53 + 1, None, 5, 6], dtype=object),
            "TX_DATETIME": [
                "2024-07-08T12:00:00+02:00",
                "2024-07-08",
                "2024-02-30 10:00:00",
                None,
            ],
        },
        index=[9, 9, 1, 0],
    )
    for name in ("b.pkl", "b.pkl.bak", "c.PKL", ".hidden.pkl", "old/b.pkl"):
        typed_pdf.to_pickle(batch_dir / name)
    string_times_pdf.to_pickle(batch_dir / "Z 1.pkl")
    typed_pdf[:0].to_pickle(batch_dir / "a-empty.pkl")
    (batch_dir / "a-cut.pkl").write_bytes(pickle.dumps(typed_pdf)[:200])
    (batch_dir / "a-list.pkl").write_bytes(pickle.dumps([1, 2]))
    return str(batch_dir)


def test_read_table_keeps_extra_column_from_later_file(spark, tmp_path):
    write_parquet(tmp_path / "a.parquet", [PAYMENT[:6]], TRANSACTIONS)
    write_parquet(tmp_path / "b.parquet", [PAYMENT], LOADED_TRANSACTIONS)
    df = read_table(spark, str(tmp_path), TRANSACTIONS, keep_extra=True)
    assert_same_rows(df, [(*PAYMENT[:6], None), PAYMENT])


def test_read_table_ignores_column_case_and_widens_numeric_types(spark, tmp_path):
    narrow_schema = StructType.fromDDL(
        TRANSACTIONS.toDDL().upper().replace("BIGINT", "INT")
    )
    df = read_table(
        spark, write_parquet(tmp_path / "t", [PAYMENT[:6]], narrow_schema), TRANSACTIONS
    )
    assert (df.schema, df.collect()) == (TRANSACTIONS, [PAYMENT[:6]])


def test_missing_or_invalid_tables_raise_input_error(spark, tmp_path):
    with pytest.raises(InputError, match="does not exist"):
        read_table(spark, f"{tmp_path}/nowhere", TRANSACTIONS)
    with pytest.raises(InputError, match="no Parquet files"):
        read_table(spark, str(tmp_path), TRANSACTIONS)
    with pytest.raises(InputError, match="tx_amount, tx_fraud"):
        read_table(
            spark, write_parquet(tmp_path / "a", [], TRANSACTIONS[:4]), TRANSACTIONS
        )
    mismatched_schema = StructType.fromDDL(
        TRANSACTIONS.toDDL().replace("DOUBLE", "STRING")
    )
    with pytest.raises(InputError, match="tx_amount .* is string, but must be double"):
        read_table(
            spark, write_parquet(tmp_path / "b", [], mismatched_schema), TRANSACTIONS
        )
