"""Session settings and the shared working folder.

Jobs keep their zones, sinks and streaming checkpoints under the folder
that the cluster names in ``spark.checkpoint.dir``.  That folder is shared
by all executors, so intermediate tables written there survive the loss of
an executor and can cut long lineages.
"""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

# Settings a trip job wants from any session it runs in.  Time zone: every
# date and time rule of the project is stated in UTC.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # A JSON object may repeat a key; the last value counts.
    "spark.sql.variant.allowDuplicateKeys": "true",
}


# Where jobs keep their outputs from run to run.
OUTPUT_DIR_SETTING = "spark.tripflow.output.dir"


def build_session(master: str | None = None, app_name: str = "tripflow",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the project's recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    quiet = {"spark.ui.enabled": "false", "spark.ui.showConsoleProgress": "false"}
    for key, value in {**RECOMMENDED_CONF, **quiet, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_dir(spark: SparkSession) -> str:
    """The shared folder for this job's outputs, from ``spark.checkpoint.dir``.

    The folder is the one ``DataFrame.checkpoint`` writes to, so outputs
    and checkpoints stay together.  On a cluster the setting must be
    present.  In local mode, when it is unset, a fresh folder is made and
    registered as the checkpoint folder, so tests and single-machine runs
    work without configuration.
    """
    context = spark.sparkContext
    if context.getCheckpointDir():
        return context.getCheckpointDir().rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        context.setCheckpointDir(configured)
        return context.getCheckpointDir().rstrip("/")
    if not context.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder shared by the cluster")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tripflow-"))
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def job_dir(spark: SparkSession, *parts: str) -> str:
    """A folder for one job's outputs under the shared working folder.

    With ``spark.tripflow.output.dir`` set, outputs lie below that folder, and a
    later run of the job replaces those of an earlier one.  Otherwise the folder
    is specific to the Spark application: sessions never write into each other's
    outputs, and only a rerun in the same session replaces its own.
    """
    outputs = spark.conf.get(OUTPUT_DIR_SETTING, None)
    if outputs:
        return "/".join([outputs.rstrip("/"), *parts])
    return "/".join([work_dir(spark), "tripflow", spark.sparkContext.applicationId, *parts])


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any file system Spark can reach."""
    jvm_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return jvm_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(jvm_path)


def table_path(sf_dir: str, name: str) -> str:
    """Path of a landed source table inside a data folder."""
    return os.path.join(sf_dir, f"{name}.parquet")
