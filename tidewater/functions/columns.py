"""Column expressions shared by the jobs (all JVM-side built-ins)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_UTC = "yyyy-MM-dd'T'HH:mm:ssX"


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def iso_utc_timestamp(c) -> Column:
    """ISO-8601 UTC text 'YYYY-MM-DDTHH:MM:SSZ' -> TIMESTAMP (an instant)."""
    return F.to_timestamp(col(c), ISO_UTC)


def iso_utc_wallclock(c) -> Column:
    """The same text as a zone-less UTC wall clock, independent of the
    session time zone; used for calendar parts (weekday, hour, month)."""
    return F.to_timestamp_ntz(F.substring(col(c), 1, 19), F.lit("yyyy-MM-dd'T'HH:mm:ss"))


def month_start(c) -> Column:
    """First day of the month of a date or timestamp, as DATE."""
    return F.trunc(F.to_date(col(c)), "month")


def exact_ratio(num, den, digits: int) -> Column:
    """num/den rounded half away from zero on exact decimals (no float
    error at the rounding boundary)."""
    q = col(num).cast("decimal(20,0)") / col(den).cast("decimal(20,0)")
    return F.round(q, digits).cast(f"decimal(38,{digits})")


def mean_sd_text(mean, sd, digits: int = 1) -> Column:
    """'%.1f +/- %.1f' of a mean and SD, rounded half to even first."""
    fmt = f"%.{digits}f +/- %.{digits}f"
    return F.when(col(mean).isNotNull() & col(sd).isNotNull(),
                  F.format_string(fmt, F.bround(col(mean), digits), F.bround(col(sd), digits)))


def effect_magnitude(d) -> Column:
    """Cohen's conventional bands on |d|; null d stays null."""
    a = F.abs(col(d))
    return (F.when(col(d).isNull(), F.lit(None).cast("string"))
            .when(a < 0.2, "negligible").when(a < 0.5, "small")
            .when(a < 0.8, "medium").otherwise("large"))


def recode(c, mapping: dict, default=None) -> Column:
    """Code -> label through a literal map (a few entries, evaluated in the
    generated code of the stage); unmapped codes give ``default``."""
    m = F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])
    out = F.element_at(m, col(c)) if mapping else F.lit(None)
    return out if default is None else F.coalesce(out, F.lit(default))


def round_by_digits(value, digits, choices, half_even: bool = True) -> Column:
    """Round ``value`` to a per-row number of digits taken from the column
    ``digits``.  Spark's round takes a literal scale, so the expression is a
    chain over the distinct digit counts in ``choices``."""
    fn = F.bround if half_even else F.round
    expr = None
    for d in sorted(set(choices)):
        branch = fn(col(value), int(d))
        expr = F.when(col(digits) == d, branch) if expr is None else expr.when(col(digits) == d, branch)
    return expr


def split_reps_load(c) -> tuple[Column, Column]:
    """A combined 'reps/load' cell (for example '8/60' or '10 / 42.5 kg') as
    (reps int, load double); cells that do not parse give nulls."""
    text = F.trim(col(c))
    pattern = r"^\s*(\d+)\s*/\s*(\d+(?:[.,]\d+)?)"
    reps = F.regexp_extract(text, pattern, 1)
    load = F.regexp_replace(F.regexp_extract(text, pattern, 2), ",", ".")
    return (F.when(reps != "", reps).try_cast("int"), F.when(load != "", load).try_cast("double"))


def correlation(x: str, y: str) -> Column:
    """Pearson correlation; null where a series is constant."""
    return F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
