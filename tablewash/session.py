"""Build a SparkSession with the recommended settings for this library. Any other session also works."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# The JVM does not JIT-compile methods above this size; Spark's fallback for them is about twice as fast.
CODEGEN_SETTINGS = {"spark.sql.codegen.hugeMethodLimit": "8000"}

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    **CODEGEN_SETTINGS,
    # Iterative jobs reuse more generated classes than fit in the default 100-entry cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site of every expression makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("tablewash").config(
        map=RECOMMENDED_SETTINGS | dict(settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any of the ``settings`` that are not already set on the session."""
    missing_settings = {
        key: value
        for key, value in settings.items()
        if spark.conf.get(key, None) is None
    }
    try:
        for key, value in missing_settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key in missing_settings:
            spark.conf.unset(key)
