"""Session setup and the shared checkpoint folder."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

# Settings every job assumes: UTC session time, adaptive execution with skew
# handling for the hot e-mail keys, and no web UI.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def open_session(app_name: str = "umzug", master: str | None = None,
                 conf: dict[str, str] | None = None) -> SparkSession:
    """Build or fetch a session with the settings the jobs rely on."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the reliable checkpoint folder, setting it from the session.

    On a cluster the folder must be shared storage named by
    ``spark.checkpoint.dir``.  Only a local-mode session without that setting
    gets a fresh folder of its own under the system temp folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a shared folder for iterative jobs")
        configured = tempfile.mkdtemp(prefix="umzug-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured
