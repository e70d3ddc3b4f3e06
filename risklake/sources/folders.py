"""Listing and renaming the folders of a stored table."""

from __future__ import annotations

from pyspark.sql import SparkSession


class Folders:
    """The folders of a table, on any file system that Spark can write to."""

    def __init__(self, spark: SparkSession, root: str):
        self.path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        self.root = root
        self.files = self.path(root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def names(self, folder: str, prefix: str = "") -> list[str]:
        at = self.path(f"{self.root}/{folder}".rstrip("/"))
        found = self.files.listStatus(at) if self.files.exists(at) else []
        return sorted(s.getPath().getName() for s in found if s.getPath().getName().startswith(prefix))

    def move(self, source: str, target: str) -> None:
        to = self.path(f"{self.root}/{target}")
        self.files.mkdirs(to.getParent())
        if not self.files.rename(self.path(f"{self.root}/{source}"), to):
            raise OSError(f"could not rename {self.root}/{source} to {target}")
