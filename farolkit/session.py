"""A Spark session configured the way the portfolio jobs expect."""

from __future__ import annotations

from pyspark.sql import SparkSession


def portfolio_session(app_name: str = "farolkit", master: str | None = None, shuffle_partitions: int | None = None,
                      extra: dict | None = None) -> SparkSession:
    """UTC session time zone (timestamps are local wall-clock values), adaptive execution
    with skew-join splitting, Arrow for the few vectorized helpers, and JIT compilation of
    large generated methods: typing a line evaluates many parsing expressions in one
    fused stage, whose generated code exceeds the JVM's default huge-method limit."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        # Keeps streaming state on local disk and in the checkpoint, not on the heap.
        "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.extraJavaOptions": "-XX:-DontCompileHugeMethods",
        "spark.executor.extraJavaOptions": "-XX:-DontCompileHugeMethods",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared folder the cluster names for reliable checkpoints, if any."""
    d = spark.conf.get("spark.checkpoint.dir", None)
    if d:
        spark.sparkContext.setCheckpointDir(d)
    return d
