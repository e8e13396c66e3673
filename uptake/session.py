"""Spark session and checkpoint helpers.

Every job runs inside one SparkSession. The settings here are the ones the
jobs rely on: UTC session time, adaptive query execution with skew-join
splitting, Arrow transfer for the few pandas-backed steps, and a shared
checkpoint folder for cutting long lineages.
"""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "4096",
    "spark.ui.enabled": "false",
    # Iterative jobs checkpoint every few rounds; remove checkpoint files
    # once nothing refers to them, so long runs do not fill the shared folder.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.parquet.datetimeRebaseModeInWrite": "CORRECTED",
}


def build_session(
    master: str | None = None,
    shuffle_partitions: int | None = None,
    app_name: str = "uptake",
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect.

    On a cluster, pass master=None so spark-submit decides; shuffle
    partitions should then be sized so one partition stays well under an
    executor's memory at the target data size.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, setting one only when none is set.

    A cluster names its shared folder in ``spark.checkpoint.dir``; that
    setting always wins. Only a local session without one gets a fresh
    private folder, because a machine-local folder is useless to executors
    on other hosts.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a shared folder that every executor can reach"
        )
    local_dir = tempfile.mkdtemp(prefix="uptake-checkpoint-")
    spark.conf.set("spark.checkpoint.dir", local_dir)
    sc.setCheckpointDir(local_dir)
    return sc.getCheckpointDir() or local_dir


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` reliably in the shared checkpoint folder.

    Used after iterative steps (model epochs, boosting rounds) so a lost
    executor recomputes from the checkpoint rather than from the start.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def cut_lineage_apart(df: DataFrame, name: str) -> tuple[DataFrame, str]:
    """Like ``cut_lineage``, in a fresh folder of its own, which is returned too and
    can go to ``remove_checkpoint`` once nothing reads the rows any more."""
    sc, shared = df.sparkSession.sparkContext, ensure_checkpoint_dir(df.sparkSession)
    folder = scratch_path(df.sparkSession, name)
    sc.setCheckpointDir(folder)
    try:
        return df.checkpoint(eager=True), folder
    finally:
        sc.setCheckpointDir(os.path.dirname(shared))


def remove_checkpoint(spark: SparkSession, folder: str) -> None:
    """Remove a folder that ``cut_lineage_apart`` made."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh path under the shared checkpoint folder for intermediate tables."""
    base = ensure_checkpoint_dir(spark)
    return os.path.join(base, f"{name}-{os.urandom(6).hex()}")


def output_path(spark: SparkSession, name: str, out_dir: str | None = None) -> str:
    """The folder that a job writes to: the given one or a fresh shared one."""
    return out_dir or scratch_path(spark, name)


_SHIPPED: set = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers.

    pandas-backed steps run functions of this package inside tasks. On a
    cluster the package is shipped with ``spark-submit --py-files`` (or
    installed on the nodes); for a local session started from any working
    folder, a zip of the package is added to the context once.
    """
    sc = spark.sparkContext
    key = id(sc._jsc)
    if key in _SHIPPED:
        return
    _SHIPPED.add(key)
    if not sc.master.startswith("local"):
        return
    import zipfile

    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    root = os.path.dirname(pkg_dir)
    zip_path = os.path.join(tempfile.mkdtemp(prefix="uptake-pkg-"), "uptake.zip")
    with zipfile.ZipFile(zip_path, "w") as zf:
        for dirpath, _dirs, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(dirpath, name)
                    zf.write(full, os.path.relpath(full, root))
    sc.addPyFile(zip_path)
