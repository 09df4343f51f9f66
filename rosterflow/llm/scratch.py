"""Intermediate tables in the folder that the whole cluster shares."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from rosterflow.session import shared_dir


class Scratch:
    """Writes intermediate results as Parquet, so that a lost executor costs no recomputation.

    The tables lie in the session's shared folder (``spark.checkpoint.dir``),
    under a name of their own.  ``drop`` removes a table that is no longer read;
    what is left goes when the session ends.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.root = f"{shared_dir(spark)}/scratch-{uuid.uuid4().hex}"
        self.made: set[str] = set()
        path = spark._jvm.org.apache.hadoop.fs.Path(self.root)
        self.fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.fs.mkdirs(path)
        self.fs.deleteOnExit(path)

    def save(self, df: DataFrame, name: str, compression: str | None = None) -> DataFrame:
        """Write ``df`` and return the stored table."""
        if name in self.made:
            raise ValueError(f"table {name} exists already")
        self.made.add(name)
        df.write.parquet(f"{self.root}/{name}", compression=compression)
        return self.spark.read.schema(df.schema).parquet(f"{self.root}/{name}")

    def drop(self, *names: str) -> None:
        """Remove tables that this object wrote and nothing reads any more."""
        for name in names:
            self.made.remove(name)
            self.fs.delete(self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{name}"), True)
