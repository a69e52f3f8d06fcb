import pytest

from tests.untidy_data import read_rows, write_parquet
from tillguard.cli import COMMANDS, main
from tillguard.plans.data_folder import table_path
from tillguard.schema import FEED
from tillguard.storage.stored_table import StoredTable


@pytest.mark.parametrize(
    "command", [job.__name__.replace("_", "-") for job in COMMANDS]
)
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        main([command, "--help"])
    assert f"usage: tillguard {command}" in capsys.readouterr().out


def test_batch_job_parses_typed_options(spark, small_data, tmp_path, capsys):
    paths = [
        "--input-path",
        table_path(small_data, "tx_history"),
        "--history-path",
        str(tmp_path),
    ]
    dates = ["--first-date", "2024-02-29", "--last-date", "2024-02-29"]
    assert main(["backfill-history", *paths, *dates]) == 0
    assert "2024-02-29" in capsys.readouterr().out
    stored_df = StoredTable(spark, str(tmp_path)).read()
    assert {str(row.tx_datetime.date()) for row in stored_df.collect()} == {
        "2024-02-29"
    }


def test_streaming_job_processes_inbox_files(spark, small_data, tmp_path):
    write_parquet(tmp_path / "inbox/0.parquet", read_rows(small_data, "tx_feed"), FEED)
    options = ["--inbox", f"{tmp_path}/inbox", "--output-path", f"{tmp_path}/output"]
    assert main(["follow-feed", *options]) == 0
    assert not StoredTable(spark, f"{tmp_path}/output/transactions").read().isEmpty()


def test_named_query_writes_to_output_path(spark, small_data, tmp_path):
    options = ["--name", "confusion_matrix", "--data-dir", small_data]
    assert main(["query", *options, "--output-path", str(tmp_path)]) == 0
    assert (
        StoredTable(spark, str(tmp_path)).read().filter("model_name = 'live'").count()
        == 4
    )


def test_user_error_prints_message_and_exits_nonzero(spark, tmp_path, capsys):
    assert (
        main(["evaluate", "--input-path", str(tmp_path), "--model-path", str(tmp_path)])
        == 1
    )
    assert capsys.readouterr().err.startswith("error: No trained model is saved")
