"""Shared-folder handling for jobs that write intermediate or output tables.

Jobs never pick a machine-local folder on their own: scratch and output
tables go under the shared folder the cluster names in `spark.checkpoint.dir`
(or the SparkContext checkpoint directory). Only a local-mode session with no
such setting gets a private temporary folder, which is then also registered
as its checkpoint directory.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """Return the cluster's shared folder, setting one up only in local mode."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    sc = spark.sparkContext
    if not configured:
        current = sc.getCheckpointDir()
        if current:
            return current
        master = sc.master or ""
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
            )
        configured = tempfile.mkdtemp(prefix="tallyspark-")
        spark.conf.set("spark.checkpoint.dir", configured)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(configured)
    return configured


def new_work_dir(spark: SparkSession, job: str) -> str:
    """A fresh, unique folder under the shared folder for one run of `job`.

    The folder keeps the shared folder's scheme, so it names the same place
    whatever the default file system is.
    """
    return os.path.join(shared_dir(spark), "tallyspark-work", f"{job}-{uuid.uuid4().hex[:12]}")


def ensure_checkpointing(spark: SparkSession) -> None:
    """Make sure `DataFrame.checkpoint()` has a reliable target."""
    shared_dir(spark)


def _file_system(spark: SparkSession, path: str):
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on whatever file system the path names."""
    fs, hpath = _file_system(spark, path)
    return bool(fs.exists(hpath))


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hpath = _file_system(spark, path)
    return bool(fs.exists(hpath)) and bool(fs.getFileStatus(hpath).isFile())


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders in a folder, in order; none if it does not exist."""
    fs, hpath = _file_system(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(f.getPath().getName() for f in fs.listStatus(hpath) if f.isDirectory())


@dataclass(frozen=True)
class Entry:
    """A file or folder in a folder."""

    name: str
    is_folder: bool
    size: int
    modified: int


def list_folder(spark: SparkSession, path: str) -> list[Entry]:
    """What a folder holds, by name; nothing if it does not exist or is a file."""
    fs, hpath = _file_system(spark, path)
    if not fs.exists(hpath) or fs.getFileStatus(hpath).isFile():
        return []
    return sorted((Entry(f.getPath().getName(), f.isDirectory(), f.getLen(), f.getModificationTime())
                   for f in fs.listStatus(hpath)), key=lambda e: e.name)


def read_text(spark: SparkSession, path: str) -> str:
    """The text of a small file."""
    fs, hpath = _file_system(spark, path)
    stream = fs.open(hpath)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def commit_text(spark: SparkSession, path: str, text: str) -> bool:
    """Create a small file that readers see whole or not at all; False if it is there already."""
    jvm = spark.sparkContext._jvm
    fs, target = _file_system(spark, path)
    written = jvm.org.apache.hadoop.fs.Path(target.getParent(), f".{target.getName()}-{uuid.uuid4().hex}")
    stream = fs.create(written, False)
    stream.write(bytearray(text, "utf-8"))
    stream.close()
    files = jvm.org.apache.hadoop.fs.FileContext.getFileContext(fs.getUri(), spark.sparkContext._jsc.hadoopConfiguration())
    # Without options a rename never replaces a file.
    options = spark.sparkContext._gateway.new_array(getattr(jvm.org.apache.hadoop.fs, "Options$Rename"), 0)
    try:
        files.rename(fs.makeQualified(written), fs.makeQualified(target), options)
    except Py4JJavaError as error:
        if "FileAlreadyExistsException" not in error.java_exception.getClass().getName():
            raise
        fs.delete(written, False)
        return False
    return True


def stage(df: DataFrame, job: str, by: str | None = None) -> DataFrame:
    """Write `df` as a parquet table under the shared folder and read it back.

    With `by`, each value of that column has its own folder, and reads of one value open no other.

    Cuts the lineage (a lost executor recomputes from the table, not from
    the sources) in one columnar pass; used for row sets that several later
    steps read. The folder goes when the application ends.
    """
    return Scratch(df.sparkSession, job).put(df, by)


class Scratch:
    """Staged tables of one job that the job can drop as soon as nothing reads them.

    Only folders written through the same object are ever removed, at the
    latest when the application ends.
    """

    def __init__(self, spark: SparkSession, job: str):
        self.spark, self.job = spark, job
        self._paths: list[str] = []

    def put(self, df: DataFrame, by: str | None = None) -> DataFrame:
        path = new_work_dir(self.spark, self.job)
        fs, hpath = _file_system(self.spark, path)
        fs.deleteOnExit(hpath)
        df.write.parquet(path, partitionBy=by)
        self._paths.append(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def drop_older(self, keep: int = 1) -> None:
        """Remove all but the newest `keep` tables."""
        while len(self._paths) > keep:
            fs, hpath = _file_system(self.spark, self._paths.pop(0))
            fs.delete(hpath, True)
