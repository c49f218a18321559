"""Spark session builders tuned for iterative graph jobs.

The library returns the same results on any session; these settings only affect performance.
"""

from collections.abc import Mapping

from pyspark.sql import SparkSession

# Runtime defaults, applied only when the deployment has not set a value.
DEFAULT_SPARK_CONF = {
    "spark.sql.session.timeZone": "UTC",
    # Join inputs are mostly one narrow row per id, so prefer hash joins to avoid sorting.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # The streams accept arbitrarily late data, so their state must be able to exceed the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    app_name: str = "holdgraph", settings: Mapping | None = None
) -> SparkSession:
    """Return a session on the cluster configured by ``spark-submit``."""
    spark = (
        SparkSession.builder.appName(app_name)
        .config(map=dict(settings or {}))
        .getOrCreate()
    )
    spark_conf = spark.sparkContext.getConf()
    for key, value in DEFAULT_SPARK_CONF.items():
        if not spark_conf.contains(key):
            spark.conf.set(key, value)
    return spark


def local_session(
    cores: int, memory: str = "8g", settings: Mapping | None = None
) -> SparkSession:
    """Return a local session with minimal logging, for tests and experiments."""
    local_conf = {
        "spark.master": f"local[{cores}]",
        "spark.driver.memory": memory,
        "spark.sql.shuffle.partitions": cores,
        "spark.sql.codegen.cache.maxEntries": 2000,
        "spark.python.sql.dataFrameDebugging.enabled": False,
        "spark.ui.enabled": False,
        "spark.ui.showConsoleProgress": False,
    }
    spark = build_session(settings={**local_conf, **(settings or {})})
    spark.sparkContext.setLogLevel("ERROR")
    return spark
