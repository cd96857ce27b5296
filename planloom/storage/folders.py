"""Directory utilities for any file system accessible to Spark."""

import tempfile
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession


@dataclass(frozen=True)
class Folder:
    """A path wrapper with file system operations that Spark's readers and writers don't provide."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    def hadoop(self):
        """Return the Hadoop ``FileSystem`` and ``Path`` for this directory."""
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def mount_path(self) -> str | None:
        """Return the OS path if the directory is on a local disk or shared mount, otherwise None."""
        fs, path = self.hadoop()
        uri = fs.makeQualified(path).toUri()
        return uri.getPath() if uri.getScheme() == "file" else None

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory doesn't exist."""
        fs, path = self.hadoop()
        if not fs.exists(path):
            return []
        return sorted(entry.getPath().getName() for entry in fs.listStatus(path))

    def exists(self) -> bool:
        fs, path = self.hadoop()
        return fs.exists(path)

    def is_complete(self) -> bool:
        """Check for the ``_SUCCESS`` marker that ``writer_with_success_marker`` creates on completion."""
        return (self / "_SUCCESS").exists()

    def size(self) -> int:
        """Return the total size in bytes of all files under the directory."""
        fs, path = self.hadoop()
        return fs.getContentSummary(path).getLength()

    def create(self) -> None:
        fs, path = self.hadoop()
        fs.mkdirs(path)

    def move_to(self, target: "Folder") -> None:
        fs, path = self.hadoop()
        if not fs.rename(path, target.hadoop()[1]):
            raise OSError(f"Could not move {self.path} to {target.path}.")


def writer_with_success_marker(df: DataFrame) -> DataFrameWriter:
    """Return a writer that creates a ``_SUCCESS`` marker on completion, even if the cluster disables markers."""
    return df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")


def work_folder(spark: SparkSession, prefix: str) -> str:
    """An unused path below the shared folder that the cluster names in ``spark.checkpoint.dir``.

    Only a session that runs in a single JVM, and so has nobody to share with, may go without that setting.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if sc.master.partition("[")[0] != "local":
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        root = tempfile.gettempdir()
    return f"{root.rstrip('/')}/planloom-{sc.applicationId}/{prefix}-{uuid.uuid4().hex}"


def get_table_folder(spark: SparkSession, name: str) -> str:
    """Return the storage directory for the tables called ``name``.

    If ``spark.planloom.tables.dir`` is set, tables persist there across runs. Otherwise
    each run uses a new work directory.
    """
    root = spark.conf.get("spark.planloom.tables.dir", None)
    return f"{root.rstrip('/')}/{name}" if root else work_folder(spark, name)
