"""Wide <-> long reshaping."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def unpivot_drop_null(df: DataFrame, ids: Sequence[str], values: Sequence[str],
                      name_col: str, value_col: str, value_type: str = "double") -> DataFrame:
    """Wide -> long with one row per non-null value (stack keeps the plan in
    one codegen stage; no shuffle)."""
    cast = [F.col(v).cast(value_type).alias(v) for v in values]
    long = df.select(*ids, *cast).unpivot(list(ids), list(values), name_col, value_col)
    return long.where(F.col(value_col).isNotNull())


def prefixed_long(df: DataFrame, ids: Sequence[str], variables: Sequence[str],
                  parts: dict[str, str], variable_col: str = "variable") -> DataFrame:
    """One row per (ids, variable) with one column per part.

    ``parts`` maps output column -> pattern with ``{v}`` for the variable,
    e.g. {"pre": "{v}_pre", "post": "{v}_post", "delta": "delta_{v}"}.
    Implemented as explode over an array of structs: a narrow, map-side
    transformation of each row.
    """
    structs = [
        F.struct(F.lit(v).alias(variable_col),
                 *[F.col(p.format(v=v)).cast("double").alias(out) for out, p in parts.items()])
        for v in variables
    ]
    return (df.select(*ids, F.explode(F.array(*structs)).alias("_v"))
            .select(*ids, "_v.*"))
