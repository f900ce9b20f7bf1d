"""Materialize intermediate results to shared storage so that they survive executor loss."""

import contextlib
import functools
import tempfile
import uuid
from collections.abc import Iterator, Mapping

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from tablesync.sources.filesystem import Folder

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"
# Write options for highly compressible data that will be sorted. Spark packs files into tasks by
# size, up to about thirty files each, so rows per file must be capped to keep the sort in memory.
SMALL_FILE_OPTIONS = {"compression": "zstd", "maxRecordsPerFile": "32768"}
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path that is accessible to all executors until the session ends."""
    return f"{_get_session_temp_dir(spark, _get_checkpoint_dir(spark))}/{prefix}-{uuid.uuid4().hex[:12]}"


def materialize(rows: DataFrame, options: Mapping[str, str] | None = None) -> DataFrame:
    """Write ``rows`` to scratch storage and read them back, truncating the lineage."""
    return _write_and_reload(rows, new_scratch_path(rows.sparkSession, "rows"), options)


@contextlib.contextmanager
def materialize_briefly(
    rows: DataFrame, options: Mapping[str, str] | None = None
) -> Iterator[DataFrame]:
    """Like ``materialize``, but delete the files when the context exits."""
    spark = rows.sparkSession
    with Folder(
        spark, _get_session_temp_dir(spark, _get_checkpoint_dir(spark))
    ).short_lived("rows") as temp_dir:
        yield _write_and_reload(rows, f"{temp_dir}/table", options)


@contextlib.contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable eager cleanup of shuffle files as soon as each query finishes."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_SETTING, None)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(_SHUFFLE_CLEANUP_SETTING)
        else:
            spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)


def materialize_with_metrics(
    rows: DataFrame, options: Mapping[str, str] | None = None, /, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Like ``materialize``, but also return aggregate metrics computed in the same pass."""
    rows, observation = observe_metrics(rows, metrics)
    return materialize(rows, options), observation.get


def observe_metrics(
    rows: DataFrame, metrics: Mapping[str, Column]
) -> tuple[DataFrame, Observation]:
    """Attach named metrics to ``rows``; the observation is populated once the rows are written."""
    observation = Observation()
    aggregates = [metric.alias(name) for name, metric in metrics.items()]
    return rows.observe(observation, *aggregates), observation


def _write_and_reload(
    rows: DataFrame, path: str, options: Mapping[str, str] | None = None
) -> DataFrame:
    rows.write.options(**(options or {})).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_SETTING} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tablesync-"))
    return sc.getCheckpointDir()


@functools.cache
def _get_session_temp_dir(spark: SparkSession, checkpoint_dir: str) -> str:
    return Folder(spark, checkpoint_dir).make_temporary("tablesync")
