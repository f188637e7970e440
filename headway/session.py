"""Session helpers: recommended settings and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings this library is tuned for. Adaptive execution coalesces the many
# small shuffle partitions of per-day work and splits skewed ones (one route
# can hold a large share of all predictions).
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "static",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}

# For jobs that hand long values (snapshots, whole landing files) to Python: a worker holds a batch in several forms
# at once, and by default Spark fills one to 64 MB.
LONG_VALUES = {"spark.sql.execution.arrow.maxBytesPerBatch": str(4 * 1024 * 1024)}


def build_session(master: str | None = "local[*]", app_name: str = "headway", shuffle_partitions: int = 8,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or return) a session with the settings above.

    With ``master=None``, as under ``spark-submit``, the master and the number of
    shuffle partitions are those that the cluster sets.
    """
    builder = SparkSession.builder.appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    if master:
        builder = builder.master(master)
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf["spark.ui.enabled"] = "false"
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def start_with(spark: SparkSession, conf: dict, start):
    """Run ``start()`` with ``conf`` set, then restore the session's own values."""
    before = {k: spark.conf.get(k, None) for k in conf}
    for k, v in conf.items():
        spark.conf.set(k, v)
    try:
        return start()
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def shared_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    On a local master without that setting (tests, a laptop) a fresh folder is
    created and registered as the checkpoint directory. On a cluster the
    setting must exist, since executors cannot see a machine-local folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="run-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def work_path(spark: SparkSession, name: str) -> str:
    """A new, unique location under the shared folder for one run's output."""
    return f"{shared_root(spark)}/headway-{name}-{uuid.uuid4().hex[:12]}"


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers (decode and listing run there).

    Zips the installed package once per application into the shared folder and
    adds it with ``addPyFile``; deployments that pass ``--py-files`` already have it.
    """
    import os
    import zipfile

    sc = spark.sparkContext
    if getattr(sc, "_headway_shipped", False):
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    target = work_path(spark, "pyfiles")
    local = target[len("file:"):] if target.startswith("file:") else target
    if "://" in local:
        return
    os.makedirs(local, exist_ok=True)
    archive = os.path.join(local, "headway.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for base, _dirs, files in os.walk(pkg_dir):
            for f in files:
                if f.endswith(".py"):
                    full = os.path.join(base, f)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    sc.addPyFile(archive)
    sc._headway_shipped = True
