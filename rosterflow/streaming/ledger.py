"""Continuous upkeep of the token ledger from a stream of calls.

Calls arrive out of ``call_ts`` order and may be delivered twice, and a
late call can change what earlier calls did, so the ledger is not folded
forward call by call.  Two facts keep each micro-batch small:

* whether a registered row gets a token depends only on the calls of its
  own state code.  Calls and rows are therefore kept in hash buckets by
  code, and a batch replays just the buckets whose codes it mentions;
* whether a row is still in the ledger depends only on the latest token
  call of all: a row survives while it was entered at most 30 days before
  that call.  Its time is noted with each update, and readers apply it.

A batch id names the update that a batch makes to each table, and a complete
update is kept when the batch is replayed.  A restart from the checkpoint
therefore neither loses nor doubles a call, and the ledger always equals
the replay of everything received.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from rosterflow.plans.ledger import LedgerModel, ledger_calls, retained
from rosterflow.session import materialize
from rosterflow.sources.buckets import BUCKETS, BucketedTable
from rosterflow.sources.schemas import SCHEMAS
from rosterflow.sources.tables import Sources

ROWS = (StructType().add("call_id", "long").add("state_code", "string").add("entered_ts", "timestamp_ntz")
        .add("access_token", "string").add("expires_ts", "timestamp_ntz"))


def _tables(spark: SparkSession, out_root: str, buckets: int) -> tuple[BucketedTable, BucketedTable]:
    """The calls that can change the ledger, and the registered rows with their tokens."""
    root = out_root.rstrip("/")
    return (BucketedTable(spark, f"{root}/calls", SCHEMAS["auth_calls"], ["state_code"], buckets),
            BucketedTable(spark, f"{root}/rows", ROWS, ["state_code"], buckets))


def _updater(calls: BucketedTable, rows: BucketedTable):
    def update(batch: DataFrame, batch_id: int) -> None:
        batch, name = materialize(batch), f"{batch_id:015d}"
        changing = batch.where(F.col("call_kind").isin("STATE", "TOKEN") & (F.col("state_code") != ""))
        touched = calls.touched(changing)
        calls.replace(touched, calls.read(touched).unionByName(changing).dropDuplicates(["call_id"]), name)
        replayed = LedgerModel(ledger_calls(Sources.from_frames(batch.sparkSession, {"auth_calls": calls.read(touched)}))).rows()
        newest = batch.where("call_kind = 'TOKEN'").agg(F.max("call_ts").cast("string")).first()[0]
        known = rows.state()["facts"].get("latest_token_call")
        rows.replace(touched, replayed, name, {"latest_token_call": max(filter(None, [newest, known]), default=None)})
    return update


def read_ledger(spark: SparkSession, out_root: str, buckets: int = BUCKETS) -> DataFrame:
    """The ledger after all batches so far: the rows that the latest token call leaves."""
    rows = _tables(spark, out_root, buckets)[1]
    state = rows.state()
    latest = F.lit(state["facts"].get("latest_token_call")).cast("timestamp_ntz")
    return rows.read(state=state).where(retained(F.col("entered_ts"), latest))


def start_ledger_stream(spark: SparkSession, source: str, out_root: str, checkpoint: str,
                        available_now: bool = True, max_files_per_trigger: int | None = None,
                        buckets: int = BUCKETS) -> StreamingQuery:
    """Start the upkeep of the ledger under ``out_root`` from call files arriving under ``source``."""
    reader = spark.readStream.schema(SCHEMAS["auth_calls"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    writer = (reader.parquet(source).writeStream.foreachBatch(_updater(*_tables(spark, out_root, buckets)))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def auth_ledger_stream(spark: SparkSession, source: str, out_root: str, checkpoint: str,
                       max_files_per_trigger: int | None = None, buckets: int = BUCKETS) -> DataFrame:
    """Consume everything available under ``source``, then return the maintained ledger."""
    start_ledger_stream(spark, source, out_root, checkpoint,
                        max_files_per_trigger=max_files_per_trigger, buckets=buckets).awaitTermination()
    return read_ledger(spark, out_root, buckets)
