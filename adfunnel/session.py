"""Required Spark configuration and a session builder for the library's entry points."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

REQUIRED_SETTINGS = {
    # All hour, day and week boundaries are in UTC.
    "spark.sql.session.timeZone": "UTC",
    # The default INT96 encoding has no statistics, so timestamp filters could not skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Otherwise pushed-down time filters use the hybrid Julian calendar and drop rows in its ten-day gap in 1582.
    "spark.sql.datetime.java8API.enabled": "true",
    # Duplicate keys are valid in a JSON object; the last value is used.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Split skewed join partitions even if the downstream aggregation then needs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}

APPLICATION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every expression takes longer than running a small report.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def configure_session(spark: SparkSession) -> SparkSession:
    """Apply the settings that the jobs rely on. Every reader in ``adfunnel.sources`` calls this."""
    for key, value in REQUIRED_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def build_session(
    app_name: str = "adfunnel", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Master and resources come from ``spark-submit`` unless set in ``settings``."""
    options = {**APPLICATION_SETTINGS, **(settings or {})}
    return configure_session(
        SparkSession.builder.appName(app_name).config(map=options).getOrCreate()
    )


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Override session settings within a ``with`` block and restore the original values on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
