"""Session settings the jobs are written for."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings every job relies on: UTC session zone (so displayed times are the
# UTC values the jobs compute), adaptive execution for runtime coalescing and
# skew splitting.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "tripzones", **conf) -> SparkSession:
    """A session with the recommended settings plus ``conf`` overrides."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(k.replace("__", "."), v)
    return builder.getOrCreate()


def prepare_session(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings to an existing session."""
    for k, v in RECOMMENDED_CONF.items():
        spark.conf.set(k, v)
    return spark


def work_folder(spark: SparkSession) -> str:
    """The shared folder for job state: the session's checkpoint folder.

    On a cluster this must be a filesystem every executor and the driver can
    reach, so it is read from the session (``spark.checkpoint.dir``) rather
    than chosen here.
    """
    sc = spark.sparkContext
    folder = sc.getCheckpointDir()
    if not folder:
        folder = spark.conf.get("spark.checkpoint.dir", None)
        if folder:
            sc.setCheckpointDir(folder)
            folder = sc.getCheckpointDir()
    if not folder:
        raise RuntimeError(
            "no shared work folder: set spark.checkpoint.dir (or call "
            "SparkContext.setCheckpointDir) to a folder all nodes can reach"
        )
    return folder.rstrip("/")
