"""Command-line interface that exposes each job as a subcommand and its parameters as options."""

import argparse
import inspect
import sys
from collections.abc import Callable, Sequence
from datetime import date
from typing import get_args, get_origin

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillguard.errors import InputError, TillguardError
from tillguard.jobs import features, ingest, models, scoring
from tillguard.jobs.end_to_end import train_and_score
from tillguard.plans.catalog import named_queries
from tillguard.session import build_session
from tillguard.sources.formatted_times import Source
from tillguard.storage.scratch import create_scratch_folder
from tillguard.storage.stored_table import StoredTable
from tillguard.storage.table_folder import TableFolder
from tillguard.streaming.features import follow_history, follow_snapshot
from tillguard.streaming.ingest import follow_feed, follow_reports
from tillguard.streaming.monitoring import follow_metrics
from tillguard.streaming.scoring import answer_cold, answer_from_snapshot, answer_live


def query(
    spark: SparkSession, name: str, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Run a named query over a data folder, and write its result if an output path is given."""
    queries = named_queries()
    if name not in queries:
        raise InputError(
            f"There is no query {name}. Choose from: {', '.join(sorted(queries))}."
        )
    result = queries[name](spark, data_dir)
    return (
        StoredTable(spark, output_path).replace(result).read()
        if output_path
        else result
    )


def compact(spark: SparkSession, table_path: str) -> DataFrame:
    """Compact the small files of a stored table."""
    return StoredTable(spark, table_path).compact().read()


def unused_folders(spark: SparkSession, path: str) -> list[str]:
    """List the folders of a stored table or model that its current version does not reference."""
    return TableFolder(spark, path).unused_folders()


COMMANDS = (
    ingest.ingest_pickles,
    ingest.load_batches,
    ingest.load_sources,
    ingest.store_transactions,
    ingest.ingest_request_lines,
    ingest.check_feed,
    ingest.merge_feed,
    ingest.apply_reports,
    features.build_features,
    features.build_history,
    features.refresh_history,
    features.backfill_history,
    features.publish_snapshot,
    features.save_codes,
    features.extend_codes,
    models.train,
    models.train_on_features,
    models.tune,
    models.evaluate,
    models.evaluate_imported,
    models.export_trees,
    models.train_and_export,
    models.retrain,
    scoring.score,
    scoring.score_with_history,
    scoring.rescore,
    train_and_score,
    follow_feed,
    follow_reports,
    follow_history,
    follow_snapshot,
    follow_metrics,
    answer_cold,
    answer_from_snapshot,
    answer_live,
    query,
    compact,
    unused_folders,
)

_OPTION_TYPES = {
    date: date.fromisoformat,
    int | None: int,
    str | None: str,
    Source: Source.parse,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job, then show the first rows of a batch result or await a stream's termination."""
    options = vars(_build_parser().parse_args(argv))
    job = options.pop("job")
    try:
        spark = build_session(f"tillguard {_to_kebab_case(job.__name__)}")
        # Use a scratch folder under the shared one so checkpoints are cleaned up when the run ends.
        spark.sparkContext.setCheckpointDir(create_scratch_folder(spark, "checkpoints"))
        result = job(spark, **options)
    except TillguardError as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif isinstance(result, DataFrame):
        result.show(truncate=False)
    else:
        sys.stdout.writelines(f"{line}\n" for line in result)
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tillguard")
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for job in COMMANDS:
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            _to_kebab_case(job.__name__),
            help=description.splitlines()[0],
            description=description,
        )
        subparser.set_defaults(job=job)
        _add_options(subparser, job)
    return parser


def _add_options(parser: argparse.ArgumentParser, job: Callable) -> None:
    _, *parameters = inspect.signature(job).parameters.values()
    for parameter in parameters:
        flag = f"--{_to_kebab_case(parameter.name)}"
        arg_type = parameter.annotation
        is_list = get_origin(arg_type) is Sequence
        arg_type = get_args(arg_type)[0] if is_list else arg_type
        kwargs = {
            "type": _OPTION_TYPES.get(arg_type, arg_type),
            "nargs": "+" if is_list else None,
        }
        if arg_type is bool:
            parser.add_argument(flag, action="store_true")
        elif parameter.default is parameter.empty:
            parser.add_argument(flag, required=True, **kwargs)
        else:
            parser.add_argument(
                flag, default=parameter.default, help="default: %(default)s", **kwargs
            )


def _to_kebab_case(name: str) -> str:
    return name.replace("_", "-")
