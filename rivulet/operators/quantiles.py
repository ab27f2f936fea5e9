"""Exact nearest-rank percentiles per group, without sorting a group in one task.

The p-th nearest-rank percentile of n values is the smallest value L such
that at least p percent of the values are <= L, i.e. the k-th smallest value
with k = ceil(p * n / 100).

A window ordered within each group would sort a whole group in one task, and
one group may hold a third of all rows.  Instead the rank is located in two
passes over integer values:

1. count values per ``(group, value >> shift)`` bucket (a partially
   aggregated shuffle) and find, by a running sum over the buckets of each
   group, the bucket holding rank k and the rank reached before it;
2. count values per exact value inside those target buckets only, and find
   the value reaching rank k.

Window partitions hold at most one row per coarse bucket, then at most
``2**shift`` distinct values, whatever the group size.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _null_safe_join(left: DataFrame, right: DataFrame, keys: list[str], extra=None) -> DataFrame:
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys],
                     *[c for c in right.columns if c not in keys])
    cond = [left[k].eqNullSafe(r[f"_r_{k}"]) for k in keys]
    if extra is not None:
        cond.append(extra(left, r))
    joined = left.join(r, reduce(lambda a, b: a & b, cond), "inner")
    return joined.drop(*[f"_r_{k}" for k in keys])


def nearest_rank_percentiles(df: DataFrame, keys: list[str], value: str,
                             percents: dict[str, int], shift: int = 20) -> DataFrame:
    """One row per group with one column per entry of ``percents`` (name -> p in 1..100).

    ``value`` must be an integral column; nulls are ignored.  Groups with no
    values are absent.
    """
    base = df.select(*keys, F.col(value).cast("bigint").alias("_v")).where(F.col("_v").isNotNull())
    wanted = F.explode(F.array(*[
        F.struct(F.lit(name).alias("_p"), F.lit(int(p)).alias("_pct")) for name, p in percents.items()]))
    coarse = (base.groupBy(*keys, F.shiftright("_v", shift).alias("_b"))
                  .agg(F.count(F.lit(1)).alias("_c")))
    in_group = Window.partitionBy(*keys)
    coarse = coarse.withColumns({
        "_cum": F.sum("_c").over(in_group.orderBy("_b").rowsBetween(Window.unboundedPreceding, 0)),
        "_n": F.sum("_c").over(in_group),
    })
    targets = (coarse.select(*keys, "_b", "_c", "_cum", "_n", wanted.alias("_w"))
                     .select(*keys, "_b", "_c", "_cum", "_n", "_w._p", "_w._pct")
                     .withColumn("_k", F.floor((F.col("_pct") * F.col("_n") + 99) / 100).cast("bigint"))
                     .where((F.col("_cum") >= F.col("_k")) & (F.col("_cum") - F.col("_c") < F.col("_k")))
                     .select(*keys, F.col("_b").alias("_tb"), "_p", "_k",
                             (F.col("_cum") - F.col("_c")).alias("_before")))
    fine_in = base.withColumn("_b", F.shiftright("_v", shift))
    fine = (_null_safe_join(fine_in, targets, keys, lambda l, r: l["_b"] == r["_tb"])
            .groupBy(*keys, "_p", "_k", "_before", "_v").agg(F.count(F.lit(1)).alias("_c")))
    fine = fine.withColumn("_cum", F.col("_before") + F.sum("_c").over(
        Window.partitionBy(*keys, "_p").orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)))
    picked = fine.where((F.col("_cum") >= F.col("_k")) & (F.col("_cum") - F.col("_c") < F.col("_k")))
    return (picked.groupBy(*keys)
                  .pivot("_p", list(percents))
                  .agg(F.first("_v")))
