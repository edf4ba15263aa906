"""Session construction and the shared scratch folder.

Jobs that must cut lineage or publish intermediate tables write them under the
folder the cluster names in ``spark.checkpoint.dir``. That folder lives on
shared storage, so a written table outlives any executor. A session started
without that setting (a laptop or a test) gets a fresh local folder, which is
only acceptable because such a session has no other machines.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every session built here carries. AQE re-plans joins and coalesces
# small shuffle partitions at run time, and its skew handling splits hot
# partitions of sort-merge joins.
DEFAULT_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "leaseline",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Return a session with the library's defaults.

    ``master`` is left to ``spark-submit`` when None. ``shuffle_partitions``
    should be sized so that one partition of the largest shuffle fits in an
    executor's memory (roughly shuffle bytes / 200 MB on a cluster).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (conf or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Reads ``spark.checkpoint.dir`` (or a checkpoint folder already set on the
    context). When neither exists, a local session gets a fresh temporary
    folder, which is then set as its checkpoint folder; a cluster session
    fails, because a machine-local folder would vanish with its executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage "
            "(for example an object-store prefix) so intermediate tables survive lost executors"
        )
    root = tempfile.mkdtemp(prefix="leaseline-")
    spark.sparkContext.setCheckpointDir(root)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def scratch_path(spark: SparkSession, label: str) -> str:
    """A new, unused folder path under the shared root for one run's table."""
    return f"{shared_root(spark)}/leaseline/{label}/{uuid.uuid4().hex}"


def stable_path(spark: SparkSession, *parts: str) -> str:
    """A fixed path under the shared root, the same in every run (for tables that reruns replace)."""
    return "/".join([shared_root(spark), "leaseline", *parts])
