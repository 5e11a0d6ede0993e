"""Session helpers: checkpoint and work folders taken from the running session."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, setting one only when none is configured.

    On a cluster `spark.checkpoint.dir` names a shared folder and is used as is.
    Sessions with a `local` master (tests, notebooks) get a fresh folder; on a
    cluster a missing setting is an error.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        configured = tempfile.mkdtemp(prefix="simrec-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, empty folder for one run's written tables, inside the checkpoint folder."""
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/simrec-work/{name}-{uuid.uuid4().hex[:12]}"


class StepTables:
    """Tables that a long computation writes on its way. Each takes the place of the last one of its name, which is deleted."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark, self.root = spark, work_dir(spark, name)
        self.written, self.paths = 0, {}

    def save(self, name: str, df: DataFrame) -> DataFrame:
        path = f"{self.root}/{self.written}-{name}"
        self.written += 1
        df.write.parquet(path)
        self.drop(name)
        self.paths[name] = path
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, *names: str) -> None:
        for path in [self.paths.pop(name) for name in names if name in self.paths]:
            hpath = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
            hpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Within it, Spark deletes a query's shuffle files when the query ends, not when the driver next collects garbage."""
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def list_dir(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries of a folder on the cluster file system, empty if it is absent."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(hpath))


def versions(spark: SparkSession, root: str) -> dict[int, bool]:
    """Every `v=<number>` folder begun under `root`, oldest first, and whether Spark finished writing it."""
    names = [n for n in list_dir(spark, root) if n[:2] == "v=" and n[2:].isdigit()]
    return dict(sorted((int(n[2:]), "_SUCCESS" in list_dir(spark, f"{root}/{n}")) for n in names))


def version_path(root: str, number: int) -> str:
    return f"{root}/v={number:06d}"
