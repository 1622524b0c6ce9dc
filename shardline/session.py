"""Session helpers: a local session for tests and scripts, and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "shardline") -> SparkSession:
    """A local session with the settings the jobs expect (UTC, AQE on, UI off)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def work_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the session's checkpoint folder.

    Jobs that cut lineage write their intermediate tables here. The folder is the
    one the cluster names in ``spark.checkpoint.dir``; only a local session
    without that setting gets a private folder under the system temp directory.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; a shared folder is required on a cluster"
            )
        base = tempfile.mkdtemp(prefix="shardline-checkpoints-")
        spark.sparkContext.setCheckpointDir(base)
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(base)
    whole = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(path).toString()
    base = (base if whole.startswith("file:") else whole).rstrip("/")  # tasks that open files need the shared file system's name
    return f"{base}/{job}-{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists, through Hadoop's file system so object stores work too."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file (a commit marker or a pointer) through Hadoop's file system.

    The text is written beside the file and then takes its place in one step, so a write that
    is interrupted leaves the earlier text as it was.
    """
    hadoop, gateway = spark.sparkContext._jvm.org.apache.hadoop.fs, spark.sparkContext._gateway
    new, old = hadoop.Path(f"{path}.{uuid.uuid4().hex[:12]}.tmp"), hadoop.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    out = old.getFileSystem(conf).create(new, False)
    out.write(bytearray(text.encode("utf-8")))
    out.close()
    rename = getattr(hadoop, "Options$Rename")
    how = gateway.new_array(rename, 1)
    how[0] = rename.OVERWRITE
    files = hadoop.FileContext.getFileContext(old.getFileSystem(conf).getUri(), conf)
    files.rename(files.makeQualified(new), files.makeQualified(old), how)


def read_text(spark: SparkSession, path: str) -> str | None:
    """Read a small text file through Hadoop's file system; None if there is none."""
    if not path_exists(spark, path):
        return None
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    stream = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).open(hpath)
    text = bytes(stream.readAllBytes()).decode("utf-8")
    stream.close()
    return text
