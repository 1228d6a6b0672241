"""Spark session lifecycle, configuration and shared scratch storage for intermediate results."""

import tempfile
import threading
import uuid
import zipfile
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar
from pathlib import Path

from pyspark import SparkConf, SparkContext, SparkFiles
from pyspark.sql import DataFrame, SparkSession

from batchlens.sources import files

_SETTINGS_LOCK = threading.RLock()
_SHIPPING_LOCK = threading.Lock()
_SCOPED_PATHS: ContextVar[list[str]] = ContextVar("scoped_scratch_paths")


@contextmanager
def application(name: str) -> Iterator[SparkSession]:
    """Yield a Spark session and clean up the application's intermediate tables on exit.

    The master and resource settings come from ``spark-submit``. If a session is already active,
    it is reused as is and not stopped on exit.
    """
    active_session = SparkSession.getActiveSession()
    spark = active_session or _create_session(name)
    try:
        with scratch_scope(spark):
            yield spark
    finally:
        if active_session is None:
            spark.stop()


def _create_session(name: str) -> SparkSession:
    """A session that serves no web page, unless ``spark.ui.enabled`` asks for it."""
    SparkContext._ensure_initialized()
    conf = SparkConf().setIfMissing("spark.ui.enabled", "false")
    return SparkSession.builder.config(conf=conf).appName(name).getOrCreate()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, object], only_unset: bool = False
) -> Iterator[None]:
    """Temporarily override SQL settings, e.g. while a streaming query starts and copies them.

    The overrides are visible to other threads, so use :func:`clone_session` for longer operations.
    """
    with _SETTINGS_LOCK:
        original_settings = {key: spark.conf.get(key, None) for key in settings}
        try:
            for key, value in settings.items():
                if original_settings[key] is None or not only_unset:
                    spark.conf.set(key, value)
            yield
        finally:
            for key, value in original_settings.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)


def clone_session(spark: SparkSession, settings: Mapping[str, object]) -> SparkSession:
    """Create a session that inherits the SQL settings of ``spark``, overridden by ``settings``.

    The new session shares the executors and cache, but its settings do not affect ``spark``.
    """
    clone = spark.newSession()
    initial_settings = clone.conf.getAll
    sql_conf = clone._jsparkSession.sessionState().conf()
    for key, value in spark.conf.getAll.items() - initial_settings.items():
        sql_conf.setConfString(key, value)
    # Disable artifact isolation: a per-session class loader would recompile all generated code.
    for key, value in {
        "spark.sql.artifact.isolation.enabled": False,
        **settings,
    }.items():
        clone.conf.set(key, value)
    return clone


def bind_to_session(df: DataFrame, spark: SparkSession) -> DataFrame:
    """Bind a DataFrame's logical plan to ``spark`` so that it runs with that session's settings."""
    if df.sparkSession is spark:
        return df
    dataset_cls = spark._jvm.org.apache.spark.sql.classic.Dataset
    return DataFrame(
        dataset_cls.ofRows(spark._jsparkSession, df._jdf.logicalPlan()), spark
    )


def get_checkpoint_dir(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    Only a local session may fall back on a temporary folder. On a cluster the folder must outlive
    any executor, so a missing setting is an error.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        shared_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not shared_dir and sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        sc.setCheckpointDir(shared_dir or tempfile.mkdtemp(prefix="batchlens-"))
    return sc.getCheckpointDir()


def ship_package(spark: SparkSession) -> None:
    """Distribute this package to the executors so Python workers can import it without installing.

    A package running from an archive is skipped, as ``--py-files`` has already distributed it.
    """
    package_dir = Path(__file__).parent
    # This directory lives as long as the application, so executors added later get the file too.
    zip_path = Path(
        SparkFiles.getRootDirectory(), "outgoing", f"{package_dir.name}-code.zip"
    )
    with _SHIPPING_LOCK:
        if not package_dir.is_dir() or zip_path.exists():
            return
        zip_path.parent.mkdir(exist_ok=True)
        with zipfile.ZipFile(zip_path, "w") as archive:
            for module in package_dir.rglob("*.py"):
                archive.writestr(
                    module.relative_to(package_dir.parent).as_posix(),
                    module.read_bytes(),
                )
        spark.sparkContext.addPyFile(str(zip_path))


def new_scratch_path(spark: SparkSession, name: str) -> str:
    """Return a unique path under the checkpoint directory.

    The path is only cleaned up if it is created inside a :func:`scratch_scope`.
    """
    path = f"{get_checkpoint_dir(spark)}/{name}-{uuid.uuid4().hex}"
    register_for_cleanup(path)
    return path


def register_for_cleanup(path: str) -> None:
    """Mark a directory this run created for cleanup by the active :func:`scratch_scope`, if any."""
    _SCOPED_PATHS.get([]).append(path)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch directories and checkpoints created inside the block.

    DataFrames built in the block may read from those paths, so write or collect them before exit.
    """
    scratch_paths: list[str] = []
    token = _SCOPED_PATHS.set(scratch_paths)
    try:
        yield
    finally:
        _SCOPED_PATHS.reset(token)
        for path in scratch_paths:
            files.delete(spark, path)
