"""How much of each interval others of the same key cover, without pairing them.

Every interval becomes two events in time.  Between two events, time is covered
while more intervals have begun than ended.  So running sums give, at any moment, the
time covered up to then and the intervals begun and ended, and an interval's
answer is the difference between its two ends.  A busy key is cut into stretches of
time whose totals are carried forward: no task holds a whole key, and however many
intervals overlap, no pair of them is built.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

STRETCH_SECONDS = 86_400


def epoch_seconds(moment: Column) -> Column:
    """Whole seconds since 1970 of a time without zone, whatever the session's zone."""
    days = F.datediff(moment.cast("date"), F.lit("1970-01-01").cast("date")).cast("long")
    return days * 86_400 + F.hour(moment) * 3600 + F.minute(moment) * 60 + F.second(moment)


def covered_time(asked: DataFrame, covers: DataFrame, key: str, id_col: str) -> DataFrame:
    """Per row of `asked`: ``id_col``, ``n_covers`` and ``covered_seconds``.

    Both frames have `key` and whole seconds ``begin`` < ``end``; `id_col` is unique in
    `asked`.  ``n_covers`` counts the rows of `covers` with the same key that share some
    time with the row; touching ends share none.  Time that several cover counts once.
    """
    # At one moment: ends of asked intervals, ends of covers, begins of asked ones, begins of covers.
    event = lambda at, order, opened, closed: F.struct(
        F.col(at).alias("at"), F.lit(order).alias("order"), F.lit(opened).alias("opened"), F.lit(closed).alias("closed"))
    both = lambda df, who, *events: df.select(F.col(key).alias("key"), who.alias("asker"), F.inline(F.array(*events)))
    events = both(asked, F.col(id_col), event("end", 0, 0, 0), event("begin", 2, 0, 0)).unionAll(
        both(covers, F.lit(None), event("end", 1, 0, 1), event("begin", 3, 1, 0))).withColumn(
        "stretch", F.floor(F.col("at") / STRETCH_SECONDS))

    earlier = Window.partitionBy("key").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    following = Window.partitionBy("key").orderBy("stretch")
    carried = events.groupBy("key", "stretch").agg(
        F.sum("opened").alias("opened"), F.sum("closed").alias("closed"), F.min("at").alias("first")).select(
        "key", "stretch", F.coalesce(F.sum("opened").over(earlier), F.lit(0)).alias("opened_before"),
        F.coalesce(F.sum("closed").over(earlier), F.lit(0)).alias("closed_before"),
        F.lead("first").over(following).alias("next_stretch"))

    order = Window.partitionBy("key", "stretch").orderBy("at", "order")
    sofar = order.rowsBetween(Window.unboundedPreceding, 0)
    running = events.join(carried, ["key", "stretch"]).select(
        "key", "stretch", "asker", "at", "order",
        (F.col("opened_before") + F.sum("opened").over(sofar)).alias("opened"),
        (F.col("closed_before") + F.sum("closed").over(sofar)).alias("closed"),
        F.coalesce(F.lead("at").over(order), "next_stretch").alias("next"))
    # Time that is covered from this event to the next one.
    passed = running.withColumn("covered", F.when(F.col("opened") > F.col("closed"), F.col("next") - F.col("at"))
                                .otherwise(0))
    totals = passed.groupBy("key", "stretch").agg(F.sum("covered").alias("total")).select(
        "key", "stretch", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("covered_before"))
    upto = F.coalesce(F.sum("covered").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    known = passed.withColumn("upto", upto).where("asker is not null").join(totals, ["key", "stretch"])
    at_end = lambda c, end: F.sum(F.when(F.col("order") == (0 if end else 2), c))
    covered = F.col("covered_before") + F.col("upto")
    return known.groupBy(F.col("asker").alias(id_col)).agg(
        (at_end(F.col("opened"), True) - at_end(F.col("closed"), False)).alias("n_covers"),
        (at_end(covered, True) - at_end(covered, False)).alias("covered_seconds"))
