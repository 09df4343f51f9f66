"""Running maxima per key that stay parallel when one key holds a large share of the rows.

A window partitioned by key sends each key to one task, and adaptive
execution cannot split a window partition.  So every key is cut at fixed
calendar steps: each (key, step) is scanned in its own window partition and
completed with the maximum carried over from the key's earlier steps.  That
carry has one row per key and step, so its size is bound by the calendar.
Rows of one timestamp always share a step, so the order inside is the full order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rosterflow.functions.columns import ts_micros
from rosterflow.session import materialize

HOUR = 3_600_000_000
DAY = 24 * HOUR
YEAR = 365 * DAY
# Steps for spans of up to some days; what begins and ends within one is taken up by the next.
SPAN_STEPS = (HOUR, 60_000_000, 1_000_000, 1_000, 1)


def _coord(df: DataFrame, col: str) -> Column:
    """The order column as a number: microseconds for timestamps, the value itself otherwise."""
    if isinstance(df.schema[col].dataType, (T.TimestampNTZType, T.TimestampType)):
        return ts_micros(col)
    return F.col(col).cast("long")


def running_max(df: DataFrame, keys: Sequence[str], order: Sequence[str], step: int,
                up_to: dict[str, str] | None = None, before: dict[str, str] | None = None) -> DataFrame:
    """Add running maxima per key, in the order of ``order`` (its first column is a time or microseconds).

    ``up_to`` maps new columns to the columns whose maximum over the rows up
    to this one they hold; ``before`` does so for the rows strictly before
    it.  NULL values are ignored; rows with a NULL key see only their own
    step.  Without ``keys`` all rows form one sequence.
    """
    ks = list(keys)
    chunked = df.withColumn("_step", F.floor(_coord(df, order[0]) / F.lit(step)))
    window = Window.partitionBy(*ks, "_step").orderBy(*order)
    wanted = [(out, col, Window.currentRow) for out, col in (up_to or {}).items()]
    wanted += [(out, col, -1) for out, col in (before or {}).items()]
    within = chunked.select("*", *[F.max(col).over(window.rowsBetween(Window.unboundedPreceding, end)).alias(f"_in_{out}")
                                   for out, col, end in wanted])
    columns = sorted({col for _, col, _ in wanted})
    earlier = Window.partitionBy(*ks).orderBy("_step").rowsBetween(Window.unboundedPreceding, -1)
    carry = (chunked.groupBy(*ks, "_step").agg(*[F.max(c).alias(f"_max_{c}") for c in columns])
             .select(*ks, "_step", *[F.max(f"_max_{c}").over(earlier).alias(f"_carry_{c}") for c in columns]))
    # greatest() ignores NULLs but takes no structs of differing nullability, so the choice is spelt out.
    def later(inside: Column, carried: Column) -> Column:
        return F.when(carried.isNull() | (inside > carried), inside).otherwise(carried)

    return (within.join(carry, [*ks, "_step"], "left")
            .select(*df.columns, *[later(F.col(f"_in_{out}"), F.col(f"_carry_{col}")).alias(out) for out, col, _ in wanted]))


def _greater(a: Column, b: Column) -> Column:
    """The greater of two structs; NULLs are ignored."""
    return F.when(a.isNull() | (b > a), b).otherwise(a)


def greatest_in_force(points: DataFrame, spans: DataFrame) -> DataFrame:
    """For each point the greatest ``value`` of the spans in force: ``from`` before ``at``, ``to`` after it.

    ``points`` has ``at`` and ``spans`` has ``from``, ``to`` and ``value``; all but the last
    are structs of a time ``ts`` and a number ``id`` that orders what shares a time.
    Returns ``at`` and ``greatest`` (NULL where nothing is in force).

    Time is cut into hours.  A span that outlasts its first hour counts there from
    its beginning on, in its last hour up to its end, and in whole hours between.  So
    a running maximum from each end of an hour and one value per whole hour
    answer every point, without pairing points with spans.  Spans within one
    hour are rare; they are answered alike by the minute, then in finer steps,
    as long as there are any.
    """
    spans = materialize(spans.where(F.col("from") < F.col("to")))
    found = points.select("at").withColumn("greatest", F.lit(None).cast(spans.schema["value"].dataType))

    def part(time: str, step: int) -> Column:
        return F.floor(ts_micros(time) / F.lit(step))

    for step in SPAN_STEPS:
        first, last = part("from.ts", step), part("to.ts", step)
        crossing = spans.where(first < last)
        rows = (found.withColumn("part", part("at.ts", step)).withColumn("is_point", F.lit(True))
                .unionByName(crossing.select(F.col("from").alias("at"), first.alias("part"), F.col("value").alias("begun")), allowMissingColumns=True)
                .unionByName(crossing.select(F.col("to").alias("at"), last.alias("part"), F.col("value").alias("ending")), allowMissingColumns=True))
        earlier = Window.partitionBy("part").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
        later = Window.partitionBy("part").orderBy(F.desc("at")).rowsBetween(Window.unboundedPreceding, -1)
        whole = (crossing.where(last - first > 1).select(F.explode(F.sequence(first + 1, last - 1)).alias("part"), "value")
                 .groupBy("part").agg(F.max("value").alias("throughout")))
        found = (rows.withColumns({"begun": F.max("begun").over(earlier), "ending": F.max("ending").over(later)}).where("is_point")
                 .join(whole, "part", "left")
                 .select("at", _greater(_greater(F.col("greatest"), F.col("throughout")), _greater(F.col("begun"), F.col("ending"))).alias("greatest")))
        spans = spans.where(first == last)
        if spans.isEmpty():
            return found
    # what begins and ends in one microsecond meets only the points of that microsecond
    time = F.col("at.ts") == F.col("from.ts")
    instant = (points.join(spans, time & (F.col("from") < F.col("at")) & (F.col("at") < F.col("to"))).groupBy("at").agg(F.max("value").alias("value")))
    return found.join(instant, "at", "left").select("at", _greater(F.col("greatest"), F.col("value")).alias("greatest"))
