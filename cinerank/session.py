"""Session settings and the shared storage location.

Jobs never invent a storage folder: written tables, model runs and stream
checkpoints live under the shared folder the cluster names in
``spark.checkpoint.dir``. Only a local-mode session without that setting
falls back to a private temporary folder.
"""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import SparkSession

# Settings every job relies on: UTC wall time for timestamp_ntz arithmetic,
# adaptive execution for runtime re-planning of joins, partitions and skew.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "cinerank",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the engine's default settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**SESSION_DEFAULTS, **(extra or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def apply_defaults(spark: SparkSession) -> None:
    """Apply the runtime-settable defaults to an existing session."""
    for key, value in SESSION_DEFAULTS.items():
        try:
            spark.conf.set(key, value)
        except Exception:  # static settings cannot change on a live session
            pass


_LOCAL_ROOTS: dict[int, str] = {}


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster the setting is required: a machine-local folder would lose
    state whenever an executor or the driver moves. A local-mode session
    without the setting (a laptop trial, a test) gets a fresh private folder
    under the system temporary directory instead.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a shared folder "
                "(for example an object-store prefix) before running stored jobs")
        key = id(spark.sparkContext)
        if key not in _LOCAL_ROOTS:
            _LOCAL_ROOTS[key] = tempfile.mkdtemp(prefix="cinerank-")
        root = _LOCAL_ROOTS[key]
    root = root.rstrip("/")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root + "/rdd")
    return root


def workspace(spark: SparkSession, base_dir: str) -> str:
    """The folder for tables, models and stream state derived from one input folder."""
    # A URI is the same from every working directory; only a plain path is made absolute.
    place = base_dir.rstrip("/") if "://" in base_dir else os.path.abspath(base_dir)
    digest = hashlib.sha1(place.encode("utf-8")).hexdigest()[:12]
    name = os.path.basename(place) or "data"
    return f"{shared_root(spark)}/cinerank/{name}-{digest}"
