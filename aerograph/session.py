"""Session settings the graph jobs rely on.

The jobs never start a cluster themselves; callers hand in a session.  These
helpers only read settings from it and fill in the few that must be present.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

# Settings every job expects.  AQE re-plans joins at run time: it turns a join
# into a broadcast only when the materialised side is measured to be small, and
# it splits skewed shuffle partitions.  Timestamps are read and written in UTC.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def apply_recommended_conf(spark: SparkSession) -> None:
    """Set the runtime SQL settings above on an existing session."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    It is the folder the cluster names in ``spark.checkpoint.dir`` (or the one
    set on the context).  Iterative jobs cut their lineage there so that a lost
    executor costs one iteration, not the whole chain.  Without a setting, a local
    session gets a temporary folder; a cluster, whose machines would not share
    one, is an error.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if sc.master.startswith("local") and not sc.master.startswith("local-cluster"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="aerograph-checkpoints-"))
        return sc.getCheckpointDir()
    raise RuntimeError(
        "no checkpoint folder: set spark.checkpoint.dir to a shared filesystem path"
    )


def output_root(spark: SparkSession) -> str:
    """Folder under which jobs write tables and reports when no path is given.

    ``aerograph.output.dir`` wins; otherwise a sub-folder of the checkpoint
    folder is used, which is shared by every executor.
    """
    explicit = spark.conf.get("aerograph.output.dir", None)
    if explicit:
        return explicit.rstrip("/")
    return checkpoint_dir(spark).rstrip("/") + "/aerograph-output"
