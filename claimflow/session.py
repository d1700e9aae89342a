"""Session helpers: the settings every job relies on and the shared working folder."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

# Settings the jobs assume. Timestamps are instants shown in UTC; local time is an
# explicit +7 hours in the jobs, never a session time zone.
REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
}


def build_session(
    master: str = "local[*]", shuffle_partitions: int = 8, app: str = "claimflow", checkpoint_dir: str | None = None
) -> SparkSession:
    """Create (or reuse) a session configured for the jobs; ``checkpoint_dir`` sets ``spark.checkpoint.dir``."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    )
    for key, value in REQUIRED_CONF.items():
        builder = builder.config(key, value)
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    spark = builder.getOrCreate()
    apply_conf(spark)
    return spark


def apply_conf(spark: SparkSession) -> None:
    """Apply the runtime settings the jobs depend on to an existing session."""
    for key, value in REQUIRED_CONF.items():
        spark.conf.set(key, value)


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide checkpoint folder named by ``spark.checkpoint.dir``.

    Jobs that cut lineage or keep state write below this folder, which a cluster must
    place on shared storage; it is read from the session. Only a single-machine session
    (a ``local`` master) without one gets a private folder of its own, since all its
    tasks share that machine's disk. A cluster session without one is an error.
    """
    sc = spark.sparkContext
    value = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not value and sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="claimflow-"))
        value = sc.getCheckpointDir()
    if not value:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at shared storage")
    return value.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint`` write below the session's ``spark.checkpoint.dir``."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    spark.sparkContext.setCheckpointDir(shared_dir(spark))
    return spark.sparkContext.getCheckpointDir()
