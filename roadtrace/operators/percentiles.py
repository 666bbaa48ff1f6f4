"""Exact percentiles of many groups, of which some may hold a large share of all rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadtrace.session import materialize

STEPS = 64  # ranges of values per factor e
CROWDED_ROWS = 1_000_000  # more than one task should gather


def exact_percentiles(rows: DataFrame, keys: list[str], value: str, shares: dict[str, float],
                      others: tuple[Column, ...] = (), crowded_rows: int = CROWDED_ROWS) -> DataFrame:
    """Percentiles of ``value``, which is never negative, for each of ``keys``, and the aggregates
    ``others`` of the same groups.

    ``shares`` maps result columns to shares from 0 to 1. A percentile lies on a straight line between
    the values at the neighbouring ranks. Rows are shuffled once, to their group. Only where more than
    ``crowded_rows`` of them share the first key are the ranks found by ranges of values, which many
    tasks can do for one group. ``rows`` is read more than once.
    """
    first = keys[0]
    crowded = materialize(rows.groupBy(first).count().where(F.col("count") > crowded_rows)
                          .select(first), "crowded-keys")
    alone = crowded.isEmpty()
    few = rows if alone else rows.join(F.broadcast(crowded), first, "left_anti")
    found = few.repartition(*keys).groupBy(*keys).agg(
        *others, F.percentile(value, list(map(float, shares.values()))).alias("_at")) \
        .withColumns({name: F.col("_at")[i] for i, name in enumerate(shares)}).drop("_at")
    if alone:
        return found
    many = rows.join(F.broadcast(crowded), first)
    ranked = _percentiles_by_range(many, keys, value, shares)
    if others:
        ranked = many.groupBy(*keys).agg(*others).join(ranked, keys)
    return found.unionByName(ranked)


def _percentiles_by_range(rows: DataFrame, keys: list[str], value: str,
                          shares: dict[str, float]) -> DataFrame:
    """:func:`exact_percentiles` of groups that may each be too large for one task.

    Equal values are counted before they are shuffled. A group's values are then cut into ranges, of
    which only the row counts are summed up in one place. Ranks are counted out only within the ranges
    that hold a rank asked for.
    """
    counted = materialize(rows.groupBy(*keys, F.col(value).alias("v")).count().withColumn(
        "range", F.floor(F.log1p(F.col("v") * 1e6) * STEPS)), "counted-values")
    group = Window.partitionBy(*keys)
    ranges = counted.groupBy(*keys, "range").agg(F.sum("count").alias("n")).withColumns({
        "end": F.sum("n").over(group.orderBy("range")), "total": F.sum("n").over(group)})
    ranks = F.explode(F.array(*(F.struct(F.lit(name).alias("name"), F.lit(float(s)).alias("share"))
                                for name, s in shares.items())))
    at = (F.col("total") - 1) * F.col("share")
    wanted = ranges.select("*", ranks.alias("q")).select("*", "q.*").withColumn("at", at) \
        .withColumn("rank", F.explode(F.array_distinct(F.array(F.floor("at"), F.ceil("at"))))) \
        .where((F.col("rank") < F.col("end")) & (F.col("rank") >= F.col("end") - F.col("n"))) \
        .select(*keys, "range", "name", "at", "rank", (F.col("end") - F.col("n")).alias("before"))
    within = Window.partitionBy(*keys, "range").orderBy("v")
    placed = counted.join(wanted.select(*keys, "range").distinct(), [*keys, "range"]) \
        .withColumn("upto", F.sum("count").over(within))
    found = placed.join(wanted, [*keys, "range"]).where(
        (F.col("rank") < F.col("before") + F.col("upto"))
        & (F.col("rank") >= F.col("before") + F.col("upto") - F.col("count")))
    ends = found.groupBy(*keys, "name").agg(
        F.min("v").alias("low"), F.max("v").alias("high"), F.first("at").alias("at"))
    line = F.col("low") + (F.col("high") - F.col("low")) * (F.col("at") - F.floor("at"))
    return ends.groupBy(*keys).agg(*(F.max(F.when(F.col("name") == name, line)).alias(name)
                                     for name in shares))
