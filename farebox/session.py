"""Session helpers: a sensible local session, and the shared folder for written tables.

Jobs that write tables or streaming checkpoints put them under the folder the cluster names in
``spark.checkpoint.dir``. It is read from the session and only set when it is unset (as in a
local run), to a fresh folder made for that run.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"

METHOD_LIMIT_KEY = "spark.sql.codegen.hugeMethodLimit"
#: HotSpot never compiles a method above 8000 bytes of bytecode; the default lets Spark generate up to 65535.
DEFAULT_METHOD_LIMIT, COMPILED_METHOD_LIMIT = "65535", "8000"

OPEN_FILES_KEY = "spark.sql.maxConcurrentOutputFileWriters"

LOCAL_CONF = {
    "spark.sql.shuffle.partitions": "8",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.driver.memory": "8g",
}


def local_session(app_name: str = "farebox", cores: str = "*", extra: dict | None = None) -> SparkSession:
    """A local session for tests and small runs; clusters should bring their own session."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app_name)
    for k, v in {**LOCAL_CONF, **(extra or {})}.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def prefer_compiled_methods(spark: SparkSession) -> None:
    """Let Spark split generated code that the JVM would only interpret, unless the session chose a limit.

    Reading two dozen text fields of a record in one generated method goes beyond what the JVM compiles.
    """
    if spark.conf.get(METHOD_LIMIT_KEY, DEFAULT_METHOD_LIMIT) == DEFAULT_METHOD_LIMIT:
        spark.conf.set(METHOD_LIMIT_KEY, COMPILED_METHOD_LIMIT)


@contextmanager
def open_files(spark: SparkSession, most: int) -> Iterator[None]:
    """Let each task of a partitioned write keep up to ``most`` files open.

    It then writes rows as they come, where it would otherwise first hold and sort all of them by partition.
    Rows of further partitions are still sorted.
    """
    before = spark.conf.get(OPEN_FILES_KEY)
    spark.conf.set(OPEN_FILES_KEY, most)
    try:
        yield
    finally:
        spark.conf.set(OPEN_FILES_KEY, before)


def shared_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set to a fresh local folder if unset."""
    current = spark.sparkContext.getConf().get(CHECKPOINT_KEY, None)
    if current:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(current)
        return current.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if not current:
        if not spark.sparkContext.master.startswith("local["):
            raise ValueError(f"set {CHECKPOINT_KEY} to a folder that all executors share")
        current = tempfile.mkdtemp(prefix="farebox-checkpoints-")
        spark.sparkContext.setCheckpointDir(current)
    return current.rstrip("/")


def run_dir(spark: SparkSession, label: str) -> str:
    """A new folder under the shared folder for the tables one run writes."""
    return f"{shared_dir(spark)}/farebox/{label}-{uuid.uuid4().hex[:12]}"
