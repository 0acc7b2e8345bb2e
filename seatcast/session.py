"""Session settings and shared storage locations.

Jobs take the session they are given.  ``build_session`` is a convenience for
scripts and tests with the settings the plans are tuned for: adaptive query
execution with skew-join splitting, UTC timestamps, a modest shuffle width and
a JVM that compiles large generated methods.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Dimension tables above this many rows are joined by shuffle instead of broadcast.
BROADCAST_MAX_ROWS = 2_000_000

# Rows in a file of a stored table.  Spark cuts reading tasks by bytes, and these tables take
# few bytes a row, so without it a task's rows, and its memory, would grow with the table.
ROWS_PER_FILE = 100_000

# The latest-version aggregates compare wide structs; their generated comparison
# methods exceed the JVM's default size limit for JIT compilation and would
# otherwise run interpreted, several times slower.
JVM_OPTIONS = "-XX:-DontCompileHugeMethods"

RECOMMENDED_CONF = {
    "spark.driver.extraJavaOptions": JVM_OPTIONS,
    "spark.executor.extraJavaOptions": JVM_OPTIONS,
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "seatcast",
                  checkpoint_dir: str | None = None, extra: dict | None = None) -> SparkSession:
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    It must be set on a cluster; only a local-mode session falls back to a
    private scratch folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; jobs that cut lineage need a shared folder")
        # A single-machine session may use a private scratch folder of its own.
        configured = tempfile.mkdtemp(prefix="seatcast-checkpoint-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def shared_root(spark: SparkSession) -> str:
    """The shared folder itself, where a later session finds what this one stored.

    Spark gives each session a checkpoint folder of its own below it.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get("spark.checkpoint.dir")
    return configured or checkpoint_root(spark)


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run's stored stages, under the shared checkpoint folder."""
    root = spark.conf.get("seatcast.work.dir", None) or checkpoint_root(spark)
    return f"{root.rstrip('/')}/seatcast-{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` reliably in the checkpoint folder; survives executor loss."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def store_once(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh folder and read it back, for a job that reads it more than once.

    Unlike a cached table, the copy belongs to this job alone, so a later job in the
    session always reads the files that are there then.
    """
    path = work_dir(df.sparkSession, name)
    df.write.option("maxRecordsPerFile", ROWS_PER_FILE).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Hint a broadcast only after checking the row count; larger tables shuffle."""
    return F.broadcast(df) if df.count() <= max_rows else df
