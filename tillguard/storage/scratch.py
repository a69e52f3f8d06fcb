"""Scratch space for intermediate results, on shared storage so that they survive executor loss."""

import re
import tempfile
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tillguard.errors import SetupError
from tillguard.storage.files import Location, TemporaryFolder

CHECKPOINT_DIR = "spark.checkpoint.dir"

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder, setting it on the Spark context if needed.

    Uses ``spark.checkpoint.dir``, falling back to the context's current checkpoint directory.
    Only a local session may leave both unset.
    """
    context = spark.sparkContext
    current_dir = context.getCheckpointDir()
    folder = spark.conf.get(CHECKPOINT_DIR, None) or current_dir
    if folder is None:
        if not re.fullmatch(r"local(\[.*\])?", context.master):
            raise SetupError(
                f"Set {CHECKPOINT_DIR} to a folder that every executor can reach."
            )
        folder = TemporaryFolder(spark, tempfile.gettempdir(), "tillguard").path
    if current_dir is None or not current_dir.startswith(
        Location(spark, folder).address()
    ):
        context.setCheckpointDir(folder)
    return folder


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty folder under the checkpoint folder, deleted on scope or application exit."""
    folder = TemporaryFolder(spark, get_checkpoint_folder(spark), label)
    if exit_stack := _scope.get():
        exit_stack.callback(folder.remove)
    return folder.path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch folders created inside this block when it exits."""
    with ExitStack() as exit_stack:
        exit_stack.callback(_scope.reset, _scope.set(exit_stack))
        yield


def materialize(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once into a reliable checkpoint, truncating the lineage."""
    get_checkpoint_folder(rows.sparkSession)
    return rows.checkpoint()


def stage_table(rows: DataFrame) -> DataFrame:
    """Materialize as Parquet, so later scans of a large table benefit from column pruning."""
    spark = rows.sparkSession
    path = f"{create_scratch_folder(spark, 'table')}/rows"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)
