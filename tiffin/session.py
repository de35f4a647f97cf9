"""Session helpers: building a session and finding the shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings the jobs are written for: adaptive execution (runtime partition
# coalescing, skew-join splitting, broadcast conversion from measured sizes),
# UTC so dates and timestamps never shift, and ANSI semantics. Skew splitting
# is forced: several jobs remove exact repeats right after a join on the same
# key, and without forcing, adaptive execution would leave a hot key's join
# partition whole rather than add the exchange the split needs.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "tiffin",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder the cluster names.

    The folder comes from the context (``setCheckpointDir``) or from the
    ``spark.checkpoint.dir`` setting. Jobs that cut lineage need it on storage
    every executor can reach, so a missing setting is an error rather than a
    silent fallback to a machine-local folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None)
    if not configured:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder on shared storage")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured
