"""Session settings and shared storage locations.

All year and time-of-day logic is defined in UTC, so every job pins the
session time zone.  Stored tables, stream checkpoints and delivery logs live
under the shared folder that the cluster names in ``spark.checkpoint.dir``;
a private temporary folder is only used for local sessions that lack it.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

UTC = "UTC"


def use_utc(spark: SparkSession) -> SparkSession:
    """Fix the session time zone to UTC, which decides year boundaries."""
    spark.conf.set("spark.sql.session.timeZone", UTC)
    return spark


def shared_root(spark: SparkSession) -> str:
    """The shared folder for durable job output.

    Read from ``spark.checkpoint.dir``.  Only a local-mode session without the
    setting gets a fresh temporary folder, which is then also used for
    ``DataFrame.checkpoint``.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    sc = _context(spark)
    if root:
        if sc is not None and sc.getCheckpointDir() is None:
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    if sc is not None and sc.getCheckpointDir():
        return sc.getCheckpointDir().rstrip("/")
    if sc is None or not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a folder shared by all executors")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="reelhouse-"))
    return sc.getCheckpointDir().rstrip("/")


def _context(spark: SparkSession):
    """The SparkContext of a classic session; None for a remote session."""
    try:
        return spark.sparkContext
    except Exception:
        return None


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder path below the shared root (not yet created)."""
    return f"{shared_root(spark)}/reelhouse/{label}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, label: str) -> DataFrame:
    """The rows of ``df``, written as a table in the shared folder and read back.

    Cuts the lineage: later jobs neither repeat the work nor lose it with an
    executor.  The table stays until the owner of the shared folder clears it.
    """
    path = fresh_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a stored table exists at ``path``.

    Asked through Hadoop's file system on a classic session; a remote
    session instead tries to read the table's schema.
    """
    sc = _context(spark)
    if sc is not None:
        jpath = sc._jvm.org.apache.hadoop.fs.Path(path)
        return bool(jpath.getFileSystem(sc._jsc.hadoopConfiguration()).exists(jpath))
    try:
        spark.read.parquet(path).schema
        return True
    except Exception:
        return False


def local_session(cores: int = 8, shuffle_partitions: int = 8) -> SparkSession:
    """A local session with the settings the jobs expect (tests and tools)."""
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("reelhouse")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", UTC)
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def partition_values(spark: SparkSession, folder: str, column: str) -> list[int]:
    """Integer values of the ``column=value`` sub-folders of ``folder``.

    A metadata listing through Hadoop's file system on a classic session;
    a remote session reads the partition column instead.
    """
    prefix = column + "="
    sc = _context(spark)
    if sc is not None:
        jpath = sc._jvm.org.apache.hadoop.fs.Path(folder)
        fs = jpath.getFileSystem(sc._jsc.hadoopConfiguration())
        if not fs.exists(jpath):
            return []
        names = [st.getPath().getName() for st in fs.listStatus(jpath) if st.isDirectory()]
        return sorted(int(n[len(prefix):]) for n in names if n.startswith(prefix))
    if not path_exists(spark, folder):
        return []
    return sorted(r[0] for r in spark.read.parquet(folder).select(column).distinct().collect())


def folders_in(spark: SparkSession, folder: str) -> list[str]:
    """The paths of a folder's sub-folders, none if it does not exist."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sorted(f"{folder}/{status.getPath().getName()}" for status in files.listStatus(path) if status.isDirectory()) if files.exists(path) else []
