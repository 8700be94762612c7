"""Benjamini-Hochberg false-discovery adjustment with window functions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def bh_adjust(df: DataFrame, groups: Sequence[str], p_col: str = "p_value",
              out_col: str = "p_bh", tie: Sequence[str] = ()) -> DataFrame:
    """Step-up BH within each group: p_bh(i) = min_{j>=i} min(1, p(j) m / j).

    m counts non-null p-values of the group; null p stays null.  Equal
    p-values get equal adjusted values (the running minimum runs from the
    largest p down, and tied p share the smallest of their bounds).
    """
    grp = list(groups)
    valid = F.col(p_col).isNotNull()
    w_all = Window.partitionBy(*grp)
    ranked = df.withColumn("_m", F.count(p_col).over(w_all))
    w_rank = Window.partitionBy(*grp).orderBy(F.col(p_col).asc_nulls_last(), *tie)
    ranked = ranked.withColumn("_j", F.row_number().over(w_rank))
    ranked = ranked.withColumn("_b", F.when(valid, F.least(F.lit(1.0), F.col(p_col) * F.col("_m") / F.col("_j"))))
    w_down = (Window.partitionBy(*grp).orderBy(F.col(p_col).desc_nulls_first(), *[F.col(t).desc() for t in tie])
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ranked = ranked.withColumn("_run", F.min("_b").over(w_down))
    # tied p-values share the adjusted value of the group of ties
    w_tie = Window.partitionBy(*grp, p_col)
    out = ranked.withColumn(out_col, F.when(valid, F.min("_run").over(w_tie)))
    return out.drop("_m", "_j", "_b", "_run")
