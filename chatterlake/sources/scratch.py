"""Scratch space in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar, copy_context

from pyspark.sql import DataFrame, SparkSession

from chatterlake.sources import files

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. Falls back to the temp folder in local mode only."""
    folder = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
        )
    return tempfile.gettempdir()


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create an empty shared folder, deleted when the enclosing :func:`scratch_scope` or the application exits."""
    folder = files.TemporaryFolder(spark, get_shared_folder(spark), prefix)
    if scope := _scope.get():
        scope.callback(folder.remove)
    return folder.path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the scratch folders this thread created in the block, so streams do not accumulate them."""
    with ExitStack() as scope:
        token = _scope.set(scope)
        try:
            yield
        finally:
            _scope.reset(token)


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to Parquet in scratch space and read it back, so it is computed only once.

    Use this for DataFrames reused by several branches of a plan, and to truncate lineage in loops. The table survives
    executor loss, supports column pruning, and gives Spark an accurate size for choosing join strategies.
    """
    spark = rows.sparkSession
    folder = create_scratch_folder(spark, "rows")
    rows.write.mode("append").parquet(folder)
    return spark.read.schema(rows.schema).parquet(files.escape_glob(folder))


def materialize_from(build_fn: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of ``build_fn``, then delete the intermediate scratch folders it created."""
    outer_context = copy_context()
    with scratch_scope():
        return outer_context.run(materialize, build_fn())


class IterationCheckpointer:
    """Checkpoint a loop in which each iteration needs only the previous one. Only the latest checkpoint is retained."""

    def __init__(self):
        self._newest = ExitStack()
        if scope := _scope.get():
            scope.enter_context(self._newest)

    def materialize(self, rows: DataFrame) -> DataFrame:
        """Materialize the next iteration and delete the previous checkpoint."""
        return self.materialize_from(lambda: rows)

    def materialize_from(self, build_fn: Callable[[], DataFrame]) -> DataFrame:
        """Like :meth:`materialize`, but also delete the intermediate scratch folders that ``build_fn`` creates."""
        with scratch_scope():
            materialized_df = materialize_from(build_fn)
            self._newest.close()
            self._newest.enter_context(_scope.get().pop_all())
        return materialized_df
