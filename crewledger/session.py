"""SparkSession creation and recommended configuration."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from threading import RLock

from pyspark.sql import SparkSession

# These do not affect results, so jobs can also run in a caller-provided session.
RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Spark's default INT96 timestamps have no statistics, which prevents data skipping in a purge.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}

# Spark reads these only at session startup. They reduce planning time without changing query plans.
STARTUP_SETTINGS = {
    # Jobs with many steps exceed the default codegen cache size of 100 classes.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # With per-session class loaders, every stream would recompile its generated code.
    "spark.sql.artifact.isolation.enabled": "false",
    # Capturing the Python call site of each column expression takes several JVM calls.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_SETTINGS_LOCK = RLock()


def _apply_missing_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> list[str]:
    missing_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in missing_keys:
        spark.conf.set(key, settings[key])
    return missing_keys


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Precedence: ``settings``, cluster config, recommended settings."""
    config = {**STARTUP_SETTINGS, **(settings or {})}
    spark = SparkSession.builder.appName(app_name).config(map=config).getOrCreate()
    _apply_missing_settings(spark, RECOMMENDED_SETTINGS)
    return spark


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any ``settings`` that are not already set on the session."""
    with _SETTINGS_LOCK:
        applied_keys = _apply_missing_settings(spark, settings)
        try:
            yield
        finally:
            for key in applied_keys:
                spark.conf.unset(key)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
