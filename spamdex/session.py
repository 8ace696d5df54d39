"""Session helpers: building a session and cutting lineage reliably."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

# Settings every job here relies on: UTC timestamps and adaptive execution
# (coalesces small shuffle partitions, splits skewed join partitions).
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "spamdex", master: str | None = None, conf: dict | None = None) -> SparkSession:
    """Return a session with the defaults above plus ``conf`` on top."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``, if any.

    The folder is also registered with the SparkContext so that
    ``DataFrame.checkpoint()`` writes there.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        return None
    sc = spark.sparkContext
    if sc._jsc.sc().getCheckpointDir().isEmpty():
        sc.setCheckpointDir(folder)
    return folder


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` so that later jobs do not recompute its plan.

    With a shared checkpoint folder configured, the rows are written there
    (they survive the loss of any executor). Without one, the rows are
    persisted in memory and on disk, which Spark recomputes from the plan
    if an executor is lost.
    """
    if checkpoint_dir(df.sparkSession):
        return df.checkpoint(eager=True)
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    cached.count()
    return cached
