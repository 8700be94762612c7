"""Small builders for the reference SQL kept beside each job.

The SQL states what a job returns in a second, independent form; tests run
it with DuckDB over the same Parquet tables.  DuckDB divides decimals as
doubles, so exact half-away-from-zero rounding of ratios is written with
integer arithmetic here.
"""


def round_ratio(num: str, den: str, digits: int) -> str:
    """ROUND(num/den, digits) half away from zero for integer num >= 0, den > 0."""
    scale = 10 ** digits
    units = (f"((2 * CAST({num} AS HUGEINT) * {scale} + CAST({den} AS HUGEINT)) "
             f"// (2 * CAST({den} AS HUGEINT)))")
    return f"CAST(CAST({units} AS DOUBLE) / {scale} AS DECIMAL(38,{digits}))"


def round_money_ratio(num: str, den: str, digits: int) -> str:
    """ROUND(num/den, digits) half away from zero for a money sum num
    (2 decimals, >= 0) and an integer den > 0."""
    return round_ratio(f"ROUND({num} * 100)", f"({den}) * 100", digits)
