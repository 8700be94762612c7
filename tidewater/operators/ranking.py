"""Row numbers, running sums and exact quantiles without one-task groups.

A window ``row_number() over (partition by g order by x)`` sorts each group
in a single task, and a window without a partition sorts everything in one
task.  Here the rows are range-partitioned on (g, x) instead, so a large
group spreads over many tasks; each task numbers its rows in sorted order,
and a small table of per-(task, group) counts and sums - at most one row
per task plus one per group - gives every task the offset of the rows
before it.  Exact quantiles follow from running counts of the distinct values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.session import ensure_checkpoint_dir


def global_rank(df: DataFrame, order: Sequence[Column], groups: Sequence[str] = (),
                value: str | None = None, partitions: int | None = None,
                rank_col: str = "rank") -> DataFrame:
    """Add ``rank_col`` (1-based, unique within each group under ``order``,
    which must be a total order) and, with ``value``, ``running_<value>``:
    the sum of ``value`` over the rows up to and including this one."""
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(g).asc_nulls_first() for g in groups] + list(order)
    ordered = df.repartitionByRange(n, *keys).sortWithinPartitions(*keys)
    x = (ordered.withColumn("_pid", F.spark_partition_id())
         .withColumn("_local", F.monotonically_increasing_id()
                     - F.shiftleft(F.spark_partition_id().cast("long"), 33)))
    # Numbered once and saved: both uses below must see the same layout, and
    # a recomputation after a lost executor could sample other range bounds.
    ensure_checkpoint_dir(spark)
    x = x.checkpoint(eager=True)
    aggs = [F.min("_local").alias("_first"), F.count(F.lit(1)).alias("_n")]
    if value is not None:
        aggs.append(F.sum(value).alias("_s"))
    stats = x.groupBy("_pid", *groups).agg(*aggs)
    before = Window.partitionBy(*groups).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    stats = stats.withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    if value is not None:
        stats = stats.withColumn("_sbefore", F.coalesce(F.sum("_s").over(before), F.lit(0)))
    renamed = stats.select("_pid", *[F.col(g).alias(f"_g_{g}") for g in groups],
                           *[c for c in stats.columns if c in ("_first", "_before", "_sbefore")])
    # at most one row per task and group: broadcast it, so the
    # numbered rows are not shuffled again by task id
    renamed = F.broadcast(renamed)
    cond = [x["_pid"] == renamed["_pid"]] + [x[g].eqNullSafe(renamed[f"_g_{g}"]) for g in groups]
    j = x.join(renamed, cond).drop(renamed["_pid"])
    j = j.withColumn(rank_col, (F.col("_before") + F.col("_local") - F.col("_first") + 1).cast("long"))
    if value is not None:
        w = Window.partitionBy("_pid", *groups).orderBy("_local").rowsBetween(Window.unboundedPreceding, 0)
        j = j.withColumn(f"running_{value}", F.col("_sbefore") + F.sum(value).over(w))
    drop = ["_pid", "_local", "_first", "_before", "_sbefore"] + [f"_g_{g}" for g in groups]
    return j.drop(*[c for c in drop if c in j.columns])


def exact_quantiles(df: DataFrame, column: str, probs: Sequence[float], groups: Sequence[str] = (),
                    names: Sequence[str] | None = None) -> DataFrame:
    """Quantiles by linear interpolation between order statistics (as
    ``percentile``/``quantile_cont``), one row per group with one column per
    probability; nulls are ignored."""
    names = list(names) if names else [f"q{int(round(p * 100))}" for p in probs]
    # Rows are counted per value before anything is ranked, so a value that
    # most rows share is one row here and never fills a task.
    counts = (df.select(*groups, F.col(column).cast("double").alias("_v")).where(F.col("_v").isNotNull())
              .groupBy(*groups, "_v").agg(F.count(F.lit(1)).alias("_c")))
    ranked = global_rank(counts, [F.col("_v").asc()], groups, value="_c")
    sizes = ranked.groupBy(*groups).agg(F.max("running__c").alias("_n"))
    sizes = F.broadcast(sizes.select(*[F.col(g).alias(f"_g_{g}") for g in groups], "_n"))
    same = F.lit(True)
    for g in groups:
        same = same & ranked[g].eqNullSafe(sizes[f"_g_{g}"])
    j = ranked.join(sizes, same)
    aggs = []
    for p, name in zip(probs, names):
        # the order statistics on both sides of place h = (n - 1) p, from 0
        h = (F.col("_n") - 1) * F.lit(float(p))
        low = F.floor(h)
        at = lambda place: F.max(F.when((place < F.col("running__c")) & (place >= F.col("running__c") - F.col("_c")), F.col("_v")))
        below, above = at(low), at(F.least(low + 1, F.col("_n") - 1))
        aggs.append((below + F.max(h - low) * (above - below)).alias(name))
    return j.groupBy(*groups).agg(*aggs)


def sequence_in_group(df: DataFrame, key: str, ts: str, tie: str, out: str = "seq") -> DataFrame:
    """``out`` = 1-based position of each row among the rows of its ``key``
    ordered by (``ts``, ``tie``), nulls last - the same numbers as
    ``row_number() over (partition by key order by ts, tie)``.

    A plain window sorts all rows of a key in one task, so a key holding a
    large share of the rows becomes one straggler.  Here rows are counted
    per (key, day of ts) with map-side partial aggregation, the counts are
    summed over earlier days per key (at most one row per day of a key),
    and rows are numbered only within (key, day): a hot key spreads over as
    many tasks as it has days."""
    # One struct column (key, day) is the grouping, join and window key:
    # struct equality treats null fields as equal, and because the join key
    # is exactly the aggregate's grouping key, Catalyst drops the join and
    # both windows from plans that never read ``out``.
    d = df.withColumn("_kd", F.struct(F.col(key).alias("k"), F.to_date(F.col(ts)).alias("d")))
    per_day = d.groupBy("_kd").agg(F.count(F.lit(1)).alias("_n"))
    earlier = (Window.partitionBy(F.col("_kd.k")).orderBy(F.col("_kd.d").asc_nulls_last())
               .rowsBetween(Window.unboundedPreceding, -1))
    # A key's first day has nothing before it, so only later days are joined.
    offsets = (per_day.select(F.col("_kd").alias("_kd2"), F.sum("_n").over(earlier).alias("_before"))
               .where(F.col("_before").isNotNull()))
    # Numbered before the join, which then needs no sort of its own.
    within = Window.partitionBy("_kd").orderBy(F.col(ts).asc_nulls_last(), F.col(tie).asc_nulls_last())
    d = d.withColumn("_within", F.row_number().over(within))
    j = d.join(offsets, d["_kd"] == offsets["_kd2"], "left")
    return (j.withColumn(out, (F.coalesce("_before", F.lit(0)) + F.col("_within")).cast("int"))
            .drop("_kd", "_kd2", "_within", "_before"))
