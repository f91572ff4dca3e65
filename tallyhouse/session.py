"""Spark session setup and scratch storage shared by all executors."""

import tempfile
import uuid
from collections.abc import Callable, Collection, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import cache

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from tallyhouse.sources.storage import NO_SUCCESS_FILE_OPTIONS, TemporaryFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Performance tuning only: job results do not depend on these settings.
SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Decoding files and parsing JSON cost far more per byte than the default assumes.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # Unlike INT96, this type has min/max statistics, so time filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Keep streaming state on disk, and upload only the changelog for each micro-batch.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # A single transform compiles far more stages than the default cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "4000",
    # Both defaults only add diagnostic detail, and slow down query building and re-planning.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
}

_step_folder: ContextVar[str | None] = ContextVar("step_folder", default=None)


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session tuned for these jobs. Omit `master` when using spark-submit."""
    builder = SparkSession.builder.appName("tallyhouse")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SESSION_DEFAULTS, **(conf or {})}).getOrCreate()


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under `spark.checkpoint.dir`, scoped to the application's lifetime."""
    return f"{_get_scratch_folder(spark)}/{label}-{uuid.uuid4().hex[:12]}"


@contextmanager
def short_lived_scratch(spark: SparkSession) -> Iterator[None]:
    """Delete this context's scratch tables on exit, so long-running streams don't pile them up."""
    folder = TemporaryFolder(_get_application_folder(spark), "step")
    token = _step_folder.set(folder.location)
    try:
        yield
    finally:
        _step_folder.reset(token)
        folder.discard()


def materialize(
    frame: DataFrame, label: str = "rows", **options: int | str
) -> DataFrame:
    """Write `frame` to a scratch table with the given writer `options` and read it back.

    This truncates the lineage and survives executor loss. It also gives the planner accurate size
    statistics, so a later join broadcasts the result only if it really is small.
    """
    return _write_and_read_back(
        frame, scratch_path(frame.sparkSession, label), **options
    )


def materialize_observed(
    frame: DataFrame, label: str, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Materialize `frame` and collect aggregate `metrics` during the write, avoiding a second job.

    A retried stage may be observed twice, so use sets and min/max rather than counts.
    """
    observation = Observation()
    observed = frame.observe(
        observation, *(metric.alias(name) for name, metric in metrics.items())
    )
    return materialize(observed, label), observation.get


class IterationCheckpointer:
    """Checkpoints each iteration's state and deletes the previous checkpoint after the write."""

    def __init__(self, label: str):
        self._label = label
        self._folder: TemporaryFolder | None = None

    def advance(self, state: DataFrame) -> DataFrame:
        previous_folder = self._folder
        self._folder = TemporaryFolder(
            _get_scratch_folder(state.sparkSession), self._label
        )
        checkpointed = _write_and_read_back(state, f"{self._folder.location}/rows")
        if previous_folder:
            previous_folder.discard()
        return checkpointed


def run_concurrently[T, R](
    spark: SparkSession,
    action: Callable[[T], R],
    items: Collection[T],
    max_workers: int = 8,
) -> list[R]:
    """Run independent Spark actions concurrently, so small ones don't leave executors idle."""
    if len(items) < 2:
        return [action(item) for item in items]
    with ThreadPoolExecutor(max_workers) as pool:
        # Wrap once per item so that each thread gets its own copy of Spark's local properties.
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), item
            )
            for item in items
        ]
        return [future.result() for future in futures]


def _write_and_read_back(
    frame: DataFrame, path: str, **options: int | str
) -> DataFrame:
    frame.write.options(**NO_SUCCESS_FILE_OPTIONS, **options).parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def _get_scratch_folder(spark: SparkSession) -> str:
    return _step_folder.get() or _get_application_folder(spark)


def _get_application_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tallyhouse-"))
        checkpoint_dir = sc.getCheckpointDir()
    return _create_application_folder(checkpoint_dir, sc.applicationId)


@cache
def _create_application_folder(shared: str, application_id: str) -> str:
    return TemporaryFolder(shared, f"tallyhouse-{application_id}").location
