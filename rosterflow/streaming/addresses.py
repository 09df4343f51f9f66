"""Continuous upkeep of the current-address table from a stream of address rows.

The stream is aggregated per (person, address type) with a stateful
streaming aggregation: the maximum of ``struct(seq, ...)`` over active
rows, which is insensitive to arrival order and to repeated rows.  In
update mode each micro-batch emits only the keys whose best row changed;
``foreachBatch`` merges them into the maintained table, of which it reads and
writes only the hash buckets that hold such keys.  The checkpoint makes a
restart resume from the last committed batch, and because a batch id names
its update (one that is complete is kept), a batch replayed after a crash
is applied once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from rosterflow.plans.student import ADDRESS_COLUMNS
from rosterflow.session import materialize
from rosterflow.sources.buckets import BUCKETS, BucketedTable
from rosterflow.sources.schemas import SCHEMAS

KEY = ["person_id", "address_type"]
VALUE_COLUMNS = [c for c in ADDRESS_COLUMNS if c not in KEY]


def address_table(spark: SparkSession, root: str, buckets: int = BUCKETS) -> BucketedTable:
    """The maintained table; its ``read`` gives the current addresses."""
    schema = StructType([SCHEMAS["postal_addresses"][c] for c in ADDRESS_COLUMNS])
    return BucketedTable(spark, root, schema, KEY, buckets)


def best_rows(stream: DataFrame) -> DataFrame:
    """Streaming aggregate: per key, the active row with the greatest sequence."""
    active = stream.where(F.nullif(F.col("status"), F.lit("")).isNull() & F.col("seq").isNotNull())
    best = F.max(F.struct(*[F.col(c) for c in VALUE_COLUMNS])).alias("_best")
    return (active.groupBy(*KEY).agg(best)
            .select(*KEY, *[F.col(f"_best.{c}").alias(c) for c in VALUE_COLUMNS])
            .select(*ADDRESS_COLUMNS))


def _merger(table: BucketedTable):
    def merge(batch: DataFrame, batch_id: int) -> None:
        batch = materialize(batch)
        touched = table.touched(batch)
        others = table.read(touched).join(batch.select(*KEY), KEY, "left_anti")
        table.replace(touched, others.unionByName(batch), f"{batch_id:015d}")
    return merge


def start_current_addresses_stream(spark: SparkSession, source: str, table_root: str, checkpoint: str,
                                   available_now: bool = True, max_files_per_trigger: int | None = None,
                                   buckets: int = BUCKETS) -> StreamingQuery:
    """Start the upkeep of ``table_root`` from address files arriving under ``source`` (folder or glob)."""
    reader = spark.readStream.schema(SCHEMAS["postal_addresses"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    writer = (best_rows(reader.parquet(source)).writeStream.outputMode("update")
              .foreachBatch(_merger(address_table(spark, table_root, buckets))).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_addresses_stream(spark: SparkSession, source: str, table_root: str, checkpoint: str,
                             max_files_per_trigger: int | None = None, buckets: int = BUCKETS) -> DataFrame:
    """Consume everything available under ``source``, then return the maintained table."""
    start_current_addresses_stream(spark, source, table_root, checkpoint,
                                   max_files_per_trigger=max_files_per_trigger, buckets=buckets).awaitTermination()
    return address_table(spark, table_root, buckets).read()
