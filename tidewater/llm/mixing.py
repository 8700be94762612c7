"""Mixing sources to target weights by pivotal dependent rounding."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm.common import free_name, stored, word_count
from tidewater.sources.tables import read_table

MAX_COPIES = 3
WEIGHTS = (1, 2, 3)
GROUP_ROWS = 64
ITEM = "struct<unit: bigint, size: double, mass: double>"


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_copies: float = MAX_COPIES) -> DataFrame:
    """Target words of every source.

    ``sizes`` has one row per ``source`` with its ``source_size``.  Sources in
    order of code point, null last, weigh ``weights``, repeating.  They share
    the sum of all sizes by weight, but none gets over ``max_copies`` times
    its own; what is left over is shared again.  That ends where each has the
    smaller of its limit and one common rate times its weight: of the sources
    by limit per weight, those before some place are at their limit, and the
    rest share what remains.  Any other place gives a lower rate."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    rows = sizes.withColumn("weight", F.array(*map(F.lit, weights))[(place - 1) % len(weights)].cast("double"))
    rows = rows.withColumn("most", F.col("source_size") * float(max_copies))
    order = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    before, after, whole = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing), Window.partitionBy()
    rest = F.sum("source_size").over(whole) - F.coalesce(F.sum("most").over(before), F.lit(0.0))
    rows = rows.withColumn("rate", rest / F.sum("weight").over(after))
    return rows.select("source", "source_size", F.least(F.col("most"), F.max("rate").over(whole) * F.col("weight")).alias("target"))


def _chance(*parts: Column) -> Column:
    """A fixed pseudo-random number in [0, 1) for these values."""
    return F.shiftrightunsigned(F.xxhash64(*parts), 11) / float(1 << 53)


def _pivot(state: Column, item: Column) -> Column:
    """Let the carried unit and the next one settle one of them.

    Both have a size and a mass, the part of the size that the mix is to take.
    Mass moves between them, with chances that keep the expected mass of each,
    until one has none or all of its size: that one is decided, and the other
    is carried on.  The sum of the masses never changes."""
    a, both = state["carry"], state["carry"]["mass"] + item["mass"]
    low, high = F.greatest(F.lit(0.0), both - item["size"]), F.least(a["size"], both)
    rise = _chance(a["unit"], item["unit"]) * (high - low) < a["mass"] - low
    carried = lambda unit, mass: F.struct(unit["unit"].alias("unit"), unit["size"].alias("size"), mass.alias("mass"))
    decided = lambda unit, take: F.struct(unit["unit"].alias("unit"), F.lit(take).alias("take"))
    step = lambda out, carry: F.struct(carry.alias("carry"), F.concat(state["done"], F.array(out)).alias("done"))
    return (F.when(a["unit"].isNull(), F.struct(carried(item, item["mass"]).alias("carry"), state["done"].alias("done")))
            .when(rise & (both >= a["size"]), step(decided(a, 1), carried(item, both - a["size"])))
            .when(rise, step(decided(item, 0), carried(a, both)))
            .when(both <= item["size"], step(decided(a, 0), carried(item, both)))
            .otherwise(step(decided(item, 1), carried(a, both - item["size"]))))


def round_masses(units: DataFrame, group_rows: int = GROUP_ROWS) -> DataFrame:
    """Decide for each unit whether the mix takes it, as ``unit`` and ``take``.

    ``units`` has ``source``, ``unit``, ``size`` and ``mass`` (between 0 and
    the size).  The sizes taken of a source add up to its masses but for one
    last unit.  Groups of about ``group_rows`` units settle all but one of
    them; what is left over is grouped again, up a tree of logarithmic height,
    so that a source of any size spreads over all tasks."""
    spark, done = units.sparkSession, []
    level = stored(units.select("source", "unit", "size", "mass"), "mix-units")
    start = F.struct(F.expr(f"cast(null as {ITEM})").alias("carry"), F.expr("cast(array() as array<struct<unit: bigint, take: int>>)").alias("done"))
    while True:
        sizes = stored(level.groupBy("source").agg(F.ceil(F.count("*") / group_rows).alias("groups")), "mix-groups")
        most = sizes.agg(F.max("groups")).first()[0] or 0
        if not most:
            break
        rows = level.join(F.broadcast(sizes), level["source"].eqNullSafe(sizes["source"])).drop(sizes["source"])
        group = F.pmod(F.xxhash64("unit", F.lit(len(done))), F.col("groups"))
        items = F.array_sort(F.collect_list(F.struct("unit", "size", "mass")))
        rows = rows.groupBy("source", group.alias("group")).agg(F.aggregate(items, start, _pivot).alias("r"))
        rows = stored(rows.select("source", "r.carry", "r.done"), "mix-level")
        done.append(rows.select(F.explode("done").alias("d")).select("d.*"))
        level = rows.select("source", "carry.*")
        if most == 1:
            last = (_chance(F.col("unit")) * F.col("size") < F.col("mass")).cast("int")
            done.append(level.select("unit", last.alias("take")))
            break
    if not done:
        return spark.createDataFrame([], "unit bigint, take int")
    out = done[0]
    for more in done[1:]:
        out = out.unionByName(more)
    return out


def mix_copies(df: DataFrame, size: Column, source_col: str = "source", id_col: str = "doc_id",
               weights: tuple[int, ...] = WEIGHTS, max_copies: int = MAX_COPIES) -> DataFrame:
    """Add a struct column ``mix`` with each row's ``size``, its source's
    ``source_size`` and ``target``, and the ``copies`` that the mix takes.

    A row of a source whose target is r times its size is taken floor(r)
    times, and once more with the chance that is left; the additional copies
    are drawn together, so that the sizes taken meet the target but for about
    one row.  Rows with the same id and source are decided together.
    A source without words has target 0.  Needs no Python and gives the same
    copies each time."""
    name = free_name(df, "mix")
    rows = df.withColumn(name, F.struct(size.alias("size"), F.xxhash64(id_col, source_col).alias("unit")))
    units = stored(rows.groupBy(F.col(source_col).alias("source"), F.col(name)["unit"].alias("unit"))
                   .agg(F.sum(F.col(name)["size"]).alias("size")), "mix-sizes")
    targets = stored(source_targets(units.groupBy("source").agg(F.sum("size").alias("source_size")), weights, max_copies), "mix-targets")
    # One row per source; Spark sends the table to all tasks if it is small.
    units = units.join(targets, units["source"].eqNullSafe(targets["source"])).drop(targets["source"])
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    units = units.withColumn("whole", F.floor(rate)).withColumn("part", rate - F.floor(rate))
    units = stored(units, "mix-rates")
    open_units = units.where("size > 0 and part > 0").select("source", "unit", F.col("size").cast("double"), (F.col("size") * F.col("part")).alias("mass"))
    taken = round_masses(open_units)
    plan = units.join(taken, "unit", "left").select(
        "unit", "source_size", "target", (F.col("whole") + F.coalesce("take", F.lit(0))).cast("long").alias("copies"))
    plan = stored(plan, "mix-plan").select(F.struct("*").alias("plan"))
    # The plan has a row per document, too many to send to all tasks.
    joined = rows.join(plan.hint("merge"), F.col(name)["unit"] == F.col("plan.unit"))
    mix = F.struct(F.col(name)["size"].alias("size"), F.col("plan.source_size"), F.col("plan.target"), F.col("plan.copies"))
    return joined.select(*[rows[f"`{c}`"] for c in df.columns], mix.alias(name))


def mixed_sizes_of(docs: DataFrame) -> DataFrame:
    """How the mix takes each document: ``size`` in words (null text: 0), the
    ``source_size`` and ``target`` of its source, and the words ``taken``,
    repeats counted."""
    mixed = mix_copies(docs.select("doc_id", "source", word_count(F.col("text")).alias("words")), F.col("words"))
    return mixed.select("doc_id", "mix.size", "mix.source_size", "mix.target", (F.col("mix.size") * F.col("mix.copies")).alias("taken"))


def mix_documents(docs: DataFrame) -> DataFrame:
    """The mix itself: rows of ``docs``, each as often as it is taken."""
    mixed = mix_copies(docs, word_count(F.col("text")))
    copies = F.array_repeat(F.lit(0), F.col(mixed.columns[-1])["copies"].cast("int"))
    return mixed.select("*", F.explode(copies).alias(free_name(mixed, "copy"))).select(*[mixed[f"`{c}`"] for c in docs.columns])


def mixed_sizes(spark: SparkSession, base: str) -> DataFrame:
    """Mix the documents of a folder to the weights of their sources."""
    return mixed_sizes_of(read_table(spark, base, "documents"))
