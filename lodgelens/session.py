"""Spark session setup with the settings that the jobs are tuned for."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

# These settings do not change results; they control how well data skew is handled.
RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Points are small but expensive in the spatial join, so split skewed partitions sooner.
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
    # Use a shuffled hash join when the tract partitions are small, to avoid sorting the listings.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    "spark.sql.session.timeZone": "UTC",
}

# These cannot be changed in a running session.
_STARTUP_SETTINGS = {
    # A full run generates several hundred classes; the default cache of 100 forces recompilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Omit ``master`` when running under ``spark-submit``.

    Recommended settings apply only to keys not set by ``settings`` or the cluster configuration.
    """
    builder = SparkSession.builder.appName("lodgelens")
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**_STARTUP_SETTINGS, **(settings or {})}).getOrCreate()
    for key, value in RECOMMENDED_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def is_local(master: str) -> bool:
    """Return whether ``master`` is single-process local mode, which excludes ``local-cluster``."""
    return master.partition("[")[0] == "local"
