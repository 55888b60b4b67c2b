"""SparkSession setup with the configuration that the jobs are tuned for."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import SparkConf
from pyspark.sql import SparkSession

SQL_DEFAULTS = {
    # Let AQE choose a shuffled hash join over sort-merge when every build partition fits in memory.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "128m",
    # Sets and sketches are small here, so a task's hash table can hold far more than 128 groups.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "16384",
}

# Capturing each expression's Python call site for error messages slows plan building by a third.
_CALL_SITES_SETTING = "spark.python.sql.dataFrameDebugging.enabled"


def get_session(
    app_name: str = "tallyplate", conf: SparkConf | None = None
) -> SparkSession:
    """Get or create the session, applying `SQL_DEFAULTS` for keys the deployment has not set."""
    builder = SparkSession.builder.appName(app_name).config(
        _CALL_SITES_SETTING, "false"
    )
    if conf is not None:
        builder = builder.config(conf=conf)
    spark = builder.getOrCreate()
    for key, value in SQL_DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode, with all tasks in the driver JVM."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


@contextmanager
def configured(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Override session settings within a `with` block and restore them on exit."""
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
