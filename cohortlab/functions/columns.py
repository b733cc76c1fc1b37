"""Column expressions shared by the jobs.

All are built from ``pyspark.sql.functions`` so they stay inside whole-stage
code generation. Comparisons named ``*_null_low`` treat a missing value as lower
than every number, the rule the claim definitions are written under.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def upper_trim(c: Column | str) -> Column:
    """Code normalized for comparison: blanks trimmed, upper case."""
    return F.upper(F.trim(col(c)))


def lower_trim(c: Column | str) -> Column:
    return F.lower(F.trim(col(c)))


def blank_to_null(c: Column | str) -> Column:
    x = col(c)
    return F.when(F.trim(x) == "", F.lit(None)).otherwise(x)


def ge_null_low(a: Column, b: Column) -> Column:
    """``a >= b`` with a missing value lower than any number (never null)."""
    return (F.when(a.isNull(), b.isNull())
            .when(b.isNull(), F.lit(True))
            .otherwise(a >= b))


def gt_null_low(a: Column, b: Column) -> Column:
    """``a > b`` with a missing value lower than any number (never null)."""
    return (F.when(a.isNull(), F.lit(False))
            .when(b.isNull(), F.lit(True))
            .otherwise(a > b))


def sum_present(*cols: Column, empty: Column | None = None) -> Column:
    """Sum of the non-null arguments; ``empty`` (default null) when all are null."""
    total = F.lit(0.0)
    for c in cols:
        total = total + F.coalesce(c, F.lit(0.0))
    any_present = F.lit(False)
    for c in cols:
        any_present = any_present | c.isNotNull()
    return F.when(any_present, total).otherwise(empty if empty is not None else F.lit(None))


def whole_years(birth: Column | str, as_of: Column | str) -> Column:
    """Completed years from ``birth`` to ``as_of`` (null when either is null)."""
    b, a = col(birth), col(as_of)
    before_birthday = (F.month(a) < F.month(b)) | (
        (F.month(a) == F.month(b)) & (F.dayofmonth(a) < F.dayofmonth(b))
    )
    return (F.year(a) - F.year(b) - F.when(before_birthday, 1).otherwise(0)).cast("int")


def rounded_age(birth: Column | str, as_of: Column, cap: int = 70, floor_age: int = 10,
                fill: int = 45) -> Column:
    """Age as days / 365.25 rounded half away from zero; capped at ``cap``.

    Ages under ``floor_age`` and missing birth dates become ``fill``.
    """
    raw = F.round(F.datediff(as_of, col(birth)) / F.lit(365.25), 0).cast("int")
    return (F.when(raw.isNull(), F.lit(fill))
            .when(raw >= cap, F.lit(cap))
            .when(raw < floor_age, F.lit(fill))
            .otherwise(raw)).cast("int")


def band(c: Column, edges: Iterable[float]) -> Column:
    """Right-closed bins numbered from 1: ``c <= e1`` is 1, ``e1 < c <= e2`` is 2, ...

    A missing value goes to band 1, as it compares lowest.
    """
    edges = list(edges)
    out = F.when(c.isNull(), F.lit(1))
    for i, e in enumerate(edges):
        out = out.when(c <= e, F.lit(i + 1))
    return out.otherwise(F.lit(len(edges) + 1)).cast("int")


def indicator(c: Column | str, value: str, normalize: bool = True) -> Column:
    """1 when the value equals ``value`` (after trimming and upper-casing), else 0."""
    x = upper_trim(c) if normalize else col(c)
    return F.when(x == F.lit(value.upper() if normalize else value), 1).otherwise(0).cast("int")


def add_years_before(c: Column | str, pivot_year: int = 1960, years: int = 100) -> Column:
    """Adds ``years`` (same month and day) to dates whose year is before ``pivot_year``."""
    x = col(c)
    return F.when(F.year(x) < pivot_year, F.add_months(x, 12 * years)).otherwise(x)


def string_sort_key(c: Column | str, nbytes: int = 7) -> Column:
    """A number that orders like the first ``nbytes`` UTF-8 bytes of a string.

    Equal prefixes give equal numbers, so the key is monotone in byte order and
    can bucket strings for range-partitioned work. Null stays null.
    """
    h = F.substring(F.hex(F.encode(col(c), "UTF-8")), 1, 2 * nbytes)
    return F.conv(F.rpad(h, 2 * nbytes, "0"), 16, 10).cast("double")


def dot(features: Column, weights: list[float]) -> Column:
    """Dot product of an array column with a literal weight vector."""
    w = F.array(*[F.lit(float(x)) for x in weights])
    return F.aggregate(F.zip_with(features, w, lambda a, b: a * b), F.lit(0.0), lambda acc, v: acc + v)


def sigmoid(z: Column) -> Column:
    """Logistic function with the argument clamped so ``exp`` cannot overflow."""
    zc = F.greatest(F.least(z, F.lit(700.0)), F.lit(-700.0))
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-zc))


def safe_div(a: Column, b: Column) -> Column:
    """``a / b``, null when ``b`` is zero or null (never raises under ANSI mode)."""
    return F.try_divide(a, b)
