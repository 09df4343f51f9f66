"""Mix sources to target weights by weighted sampling without replacement.

Every source gets a share of a word budget.  A target above a source's size is
met by whole passes over the source (epochs), then by a fraction of it: each
document draws an exponential key divided by its quality weight, and documents
are taken by rising key until the rest of the target is used
(Efraimidis-Spirakis sampling).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rosterflow.llm.running import running_sum
from rosterflow.llm.scratch import Scratch

WORD = r"[^\x20\x09-\x0D]+"
BUDGET = 1.5
MOST_EPOCHS = 2.0
#: Weights of the sources in the order of their names, repeating.
SOURCE_WEIGHTS = (3.0, 1.0, 2.0)
#: Blocks per e-fold of the key.  A block holds at most exp(-1) / BLOCKS of a source, whatever the weights are.
BLOCKS = 256


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def prose_weight(text: Column, size: Column) -> Column:
    """Quality weight from the mean word length: 1 between 3 and 9 characters, falling to 0.1 outside."""
    mean = F.length(text) / F.greatest(size, F.lit(1)) - 1
    return F.coalesce(F.greatest(F.lit(0.1), F.least(F.lit(1.0), mean / 3, F.try_divide(F.lit(9.0), mean))), F.lit(0.1))


def source_targets(sizes: DataFrame, budget: float = BUDGET, most: float = MOST_EPOCHS,
                   weights: tuple[float, ...] = SOURCE_WEIGHTS) -> DataFrame:
    """Targets of sources: ``budget`` times all sizes, shared by weight, none above ``most`` times its size.

    ``sizes`` has one row per source: ``source``, ``source_size``.  Sources are
    filled up in the order of size by weight; what full ones leave goes to the
    others by weight, which one running sum over the sources settles.
    """
    by_name = Window.orderBy(F.col("source").isNull(), "source")
    turn = ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int")
    weighed = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), turn))
    filling = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").isNull(), "source")
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    rest = filling.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    cap = F.col("source_size") * F.lit(float(most))
    level = ((F.sum("source_size").over(everything) * budget - F.coalesce(F.sum(cap).over(before), F.lit(0.0)))
             / F.sum("weight").over(rest))
    # the first source that its share doesn't fill sets the level of all that follow
    open_level = F.min(F.when(F.col("level") * F.col("weight") < F.col("cap"), F.struct("fill_rank", "level"))).over(everything)
    return (weighed.withColumns({"cap": cap, "level": level, "fill_rank": F.row_number().over(filling)})
            .withColumn("open", open_level)
            .withColumn("target", F.when(F.col("fill_rank") >= F.col("open.fill_rank"),
                                         F.least("cap", F.col("open.level") * F.col("weight"))).otherwise(F.col("cap")))
            .select("source", "source_size", "target"))


def mix(documents: DataFrame, scratch: Scratch, budget: float = BUDGET, most: float = MOST_EPOCHS,
        weights: tuple[float, ...] = SOURCE_WEIGHTS, seed: int = 7) -> DataFrame:
    """How often the mix takes each document.

    Returns one row per input row: ``doc_id``, ``size`` (words), ``source_size``,
    ``target`` (words, of its source), ``taken`` (words), ``copies``.  A document
    is taken whole or not at all in the fractional pass, so a source misses its
    target by half a document at most.  NULL and empty texts have size 0 and
    are never taken; a NULL source is a source; rows that repeat a document
    count as further documents; an empty table gives an empty result.  Keys
    come from a hash of ``doc_id``, so reruns agree.  Extra columns are ignored.
    """
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 11) + F.lit(0.5)) / float(2 ** 53)
    sized = scratch.save(
        documents.select("doc_id", "source", word_count(F.col("text")).alias("size"), "text")
        .select("doc_id", "source", "size",
                (F.log(-F.log(uniform)) - F.log(prose_weight(F.col("text"), F.col("size")))).alias("key")), "sized")
    targets = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), budget, most, weights)
    placed = running_sum(sized.withColumn("block", F.floor(F.col("key") * BLOCKS)), "source", "block",
                         [F.col("key"), F.col("doc_id"), F.col("size")], "size", "before")
    epochs = F.floor(F.col("target") / F.greatest("source_size", F.lit(1)))
    fraction = F.col("target") - F.col("epochs") * F.col("source_size")
    chosen = F.col("before") + F.col("size") / 2 <= F.col("fraction")
    return (placed.join(targets.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")))
            .withColumn("epochs", epochs).withColumn("fraction", fraction)
            .withColumn("copies", F.when(F.col("size") == 0, 0)
                        .otherwise(F.col("epochs") + F.when(chosen & (F.col("fraction") > 0), 1).otherwise(0)).cast("int"))
            .select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies"))


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Mix all ``documents`` under ``root``; see ``mix``."""
    return mix(spark.read.parquet(f"{root}/documents.parquet"), Scratch(spark))
