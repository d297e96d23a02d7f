"""Session helpers: a sensible local session and the shared checkpoint folder."""

from __future__ import annotations

import sys

from pyspark import cloudpickle
from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", app_name: str = "countflow", **conf: str) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume.

    Timestamps are zone-less throughout, but the session time zone is pinned to
    UTC so that any conversion Spark performs is the identity.
    """
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in {**DEFAULT_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder the cluster names.

    ``spark.checkpoint.dir`` (or a directory set with
    ``SparkContext.setCheckpointDir``) is used as is. Without either, the jobs
    fall back to a ``_checkpoints`` folder inside the SQL warehouse, which is
    the shared location tables are written to anyway.
    """
    sc_dir = spark.sparkContext.getCheckpointDir()
    if sc_dir:
        return sc_dir
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if conf_dir:
        spark.sparkContext.setCheckpointDir(conf_dir)
        return spark.sparkContext.getCheckpointDir()
    warehouse = spark.conf.get("spark.sql.warehouse.dir")
    target = warehouse.rstrip("/") + "/_checkpoints"
    spark.sparkContext.setCheckpointDir(target)
    return spark.sparkContext.getCheckpointDir()


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint()`` has a reliable folder to write to."""
    return checkpoint_root(spark)


def ship_code() -> None:
    """Let Python workers run this package's functions without installing it.

    Functions and modules of the package are pickled by value into the tasks
    that use them (grouped-map and map-in-pandas steps). Deployments that ship
    the package with ``--py-files`` or install it on the executors do not
    need this, and it does no harm there.
    """
    package = sys.modules[__name__.split(".")[0]]
    cloudpickle.register_pickle_by_value(package)
