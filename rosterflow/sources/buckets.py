"""Tables kept in hash buckets, so that an update reads and writes only the buckets it touches."""

from __future__ import annotations

import uuid
from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rosterflow.sources.sinks import create_marker, delete_folder, list_names, read_json, write_json

COMMITS, PLACES = "_commits", "_places"
#: Enough for tables of a few gigabytes.
BUCKETS = 16


class BucketedTable:
    """A table under ``root`` that small updates keep current.

    ``keys`` decide in which of ``buckets`` a row lies; choose their number so that one
    holds some hundreds of megabytes.  An update writes the buckets that it changes
    to a folder of its own, with a list of where every bucket of the table now lies.  It
    becomes current by one marker, so readers always find a whole table and a stopped
    update leaves no trace in it.  Of the updates that this object made, the newest ``keep``
    stay readable; what other runs wrote is never removed.
    """

    def __init__(self, spark: SparkSession, root: str, schema: StructType, keys: list[str], buckets: int = BUCKETS, keep: int = 3):
        self.spark, self.root, self.schema, self.keys = spark, root.rstrip("/"), schema, keys
        self.buckets, self.keep = buckets, keep
        self.made: dict[str, set[str]] = {}
        self.current: list[tuple[str, dict[str, str]]] = []

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(*self.keys), F.lit(self.buckets)).cast("int")

    def touched(self, rows: DataFrame) -> set[int]:
        """The buckets in which the keys of ``rows`` lie."""
        return {row[0] for row in rows.select(self._bucket()).distinct().collect()}

    def updates(self) -> list[str]:
        """Names of the complete updates, oldest first."""
        return sorted(list_names(self.spark, f"{self.root}/{COMMITS}"))

    def state(self) -> dict:
        """Of the newest update: where each bucket lies (``places``) and what was noted with it (``facts``)."""
        done = self.updates()
        if not done:
            return {"buckets": self.buckets, "places": {}, "facts": {}}
        state = read_json(self.spark, f"{self.root}/{done[-1]}/{PLACES}")
        if state["buckets"] != self.buckets:
            raise ValueError(f"{self.root} is kept in {state['buckets']} buckets, not {self.buckets}")
        return state

    def read(self, buckets: Collection[int] | None = None, state: dict | None = None) -> DataFrame:
        """The rows of all buckets or of some, as of ``state`` (the newest, if not given)."""
        folders = [f"{self.root}/{update}/bucket={bucket}" for bucket, update in (state or self.state())["places"].items()
                   if buckets is None or int(bucket) in buckets]
        return self.spark.read.schema(self.schema).parquet(*folders) if folders else self.spark.createDataFrame([], self.schema)

    def replace(self, buckets: Collection[int], rows: DataFrame, update: str, facts: dict | None = None) -> None:
        """Make ``rows`` the whole content of ``buckets``; all other buckets stay as they are.

        Names of updates must rise.  One that is already complete is kept as it is, so
        a caller may repeat its work after a failure.
        """
        if any(done.rsplit("-", 1)[0] == update for done in self.updates()):
            return
        places, name = self.state()["places"], f"{update}-{uuid.uuid4().hex[:8]}"
        folder = f"{self.root}/{name}"
        # Rebalancing gives each bucket few files, yet splits one that is too large for a task.
        (rows.select(*self.schema.names, self._bucket().alias("bucket")).hint("rebalance", "bucket")
         .write.partitionBy("bucket").parquet(folder))
        written = {entry.split("=")[1] for entry in list_names(self.spark, folder) if entry.startswith("bucket=")}
        places = {b: at for b, at in places.items() if int(b) not in buckets} | dict.fromkeys(written, name)
        write_json(self.spark, f"{folder}/{PLACES}", {"buckets": self.buckets, "places": places, "facts": facts or {}})
        create_marker(self.spark, f"{self.root}/{COMMITS}/{name}")
        self.made[name] = written
        self.current.append((name, places))
        self._drop_superseded()

    def _drop_superseded(self) -> None:
        while len(self.current) > self.keep:
            # without its marker, no new reader takes an update that is half removed
            delete_folder(self.spark, f"{self.root}/{COMMITS}/{self.current.pop(0)[0]}")
        readable = {name for name, _ in self.current}
        needed = {(at, bucket) for _, places in self.current for bucket, at in places.items()}
        for name, buckets in list(self.made.items()):
            stale = {bucket for bucket in buckets if (name, bucket) not in needed}
            if stale == buckets and name not in readable:
                delete_folder(self.spark, f"{self.root}/{name}")
                del self.made[name]
            else:
                for bucket in stale:
                    delete_folder(self.spark, f"{self.root}/{name}/bucket={bucket}")
                self.made[name] = buckets - stale
