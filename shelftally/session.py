"""SparkSession builder with configuration tuned for these jobs.

The library works with any session; this builder is used by the CLI and the tests.
"""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A single job generates more classes than the default codegen cache holds, forcing recompiles.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # The JVM does not JIT-compile larger methods, and conforming a wide sheet would generate one.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Per-session class loaders prevent streaming and batch steps from sharing the codegen cache.
    "spark.sql.artifact.isolation.enabled": "false",
}


def build_session(
    app_name: str = "shelftally",
    local_cores: int | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a Spark session.

    If ``local_cores`` is set, run in local mode with 1 GB of driver memory per core. Otherwise, use
    the master configured by ``spark-submit``.
    """
    conf = dict(_SETTINGS)
    if local_cores:
        conf |= {
            "spark.master": f"local[{local_cores}]",
            "spark.sql.shuffle.partitions": str(local_cores),
            # Stock lines compress about 20x, so even a small file is worth splitting.
            "spark.sql.files.openCostInBytes": "512k",
            "spark.driver.memory": f"{local_cores}g",
            "spark.driver.defaultJavaOptions": "-XX:+UseParallelGC",
            "spark.ui.showConsoleProgress": "false",
        }
    conf |= settings or {}
    return SparkSession.builder.appName(app_name).config(map=conf).getOrCreate()


@contextmanager
def temporary_setting(
    spark: SparkSession, name: str, value: str | int
) -> Iterator[None]:
    """Override a session setting for the duration of a ``with`` block."""
    previous_value = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous_value)
