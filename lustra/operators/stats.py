"""Column statistics that are exact and bounded in memory at any scale.

Quantiles are found digit by digit. A sketch, which often comes with another
pass over the table, tells about where a quantile lies. One pass then counts the
values there by their place between the bracket's ends, in DIGITS steps, and
all others by the side they are on. The step that holds the wanted rank nearly
always has one value; otherwise it is the bracket of another pass. The driver
sees counts only, and never more of them when the table grows. No value
is sorted, shuffled or written, and a sketch that is far off costs a pass, not the result."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lustra.functions.text import quote

#: Values that a sketch tells of a column, from the least to the largest.
STEPS = 100
DIGITS = 8192


def clean_values(c: str, dtype: T.DataType):
    """The column as double with null and NaN removed (as null)."""
    x = F.col(quote(c)).cast("double")
    if isinstance(dtype, (T.FloatType, T.DoubleType)):
        x = F.when(~F.isnan(x), x)
    return x


def sketch(values: Column) -> Column:
    """An aggregate: about the quantiles 0, 1/STEPS, ... 1 of a column of doubles."""
    return F.percentile_approx(values, [i / STEPS for i in range(STEPS + 1)], 10 * STEPS)


def bracket(sketched: list | None, q: float) -> tuple[float, float]:
    """Two values that most likely have the quantile between them."""
    if not sketched:
        return 0.0, 0.0
    return sketched[max(math.floor(q * STEPS) - 1, 0)], sketched[min(math.ceil(q * STEPS) + 1, STEPS)]


def exact_quantiles(df: DataFrame, columns: list[str], qs: list[float], near: dict | None = None) -> dict[str, list]:
    """Linearly interpolated quantiles (position q*(n-1)) of each column's
    non-null, non-NaN values; None for a column without values.

    ``near`` ({column: brackets}) saves the pass that sketches the columns."""
    if not columns:
        return {}
    types = {f.name: f.dataType for f in df.schema.fields}
    values = {c: clean_values(c, types[c]) for c in columns}
    if near is None:
        sketches = df.agg(*[sketch(values[c]).alias(f"s{i}") for i, c in enumerate(columns)]).first()
        near = {c: [bracket(sketches[i], q) for q in qs] for i, c in enumerate(columns)}
    sizes, found, open_brackets = {}, {c: {} for c in columns}, {c: near[c] for c in columns}
    while open_brackets:
        counted = _counted(df, {c: (values[c], brackets) for c, brackets in open_brackets.items()})
        open_brackets = {}
        for c, steps in counted.items():
            sizes.setdefault(c, sum(n for n, _, _ in steps))
            missing = {r for q in qs if sizes[c] for r in _ranks(q, sizes[c])} - found[c].keys()
            if unclear := _located(steps, sorted(missing), found[c]):
                open_brackets[c] = unclear

    def quantile(c: str, q: float) -> float | None:
        if not sizes[c]:
            return None
        low, high = (found[c][r] for r in _ranks(q, sizes[c]))
        at = q * (sizes[c] - 1)
        return low if low == high else low + (high - low) * (at - math.floor(at))

    return {c: [quantile(c, q) for q in qs] for c in columns}


def _ranks(q: float, n: int) -> tuple[int, int]:
    return math.floor(q * (n - 1)), math.ceil(q * (n - 1))


def _step(x: Column, brackets: list[tuple[float, float]]) -> Column:
    """A whole number that grows with x: one for all values between two brackets, DIGITS and more within each."""
    step, at = F, 0
    for low, high in sorted(set(brackets)):
        part = (x / 2 - low / 2) / F.lit(high / 2 - low / 2 or 1.0)  # halves don't overflow
        step = step.when(x < low, at).when(x == low, at + 1)
        step = step.when(x < high, at + 2 + F.floor(part * DIGITS).cast("int")).when(x == high, at + DIGITS + 3)
        at += DIGITS + 4
    return step.otherwise(at)


def _counted(df: DataFrame, columns: dict[str, tuple]) -> dict[str, list[tuple]]:
    """For each column its steps in order: how many values each has, the least and the largest."""
    cells = [F.struct(F.lit(i).alias("column"), x.alias("value"), _step(x, near).alias("step")) for i, (x, near) in enumerate(columns.values())]
    counted = df.select(F.inline(F.array(*cells))).where("value is not null").groupBy("column", "step")
    rows = sorted(counted.agg(F.count("*"), F.min("value"), F.max("value")).collect())
    return {c: [tuple(r)[2:] for r in rows if r.column == i] for i, c in enumerate(columns)}


def _located(steps: list[tuple], ranks: list[int], found: dict[int, float]) -> list[tuple[float, float]]:
    """Adds to ``found`` the value at each rank that its step tells, and returns the ends of the other steps."""
    unclear, before, wanted = [], 0, iter(ranks)
    rank = next(wanted, None)
    for n, low, high in steps:
        while rank is not None and rank < before + n:
            if low == high or rank in (before, before + n - 1):
                found[rank] = low if rank == before else high
            else:
                unclear.append((low, high))
            rank = next(wanted, None)
        before += n
    return unclear


def moments(df: DataFrame, columns: list[str]) -> dict[str, dict]:
    """Mean, sample standard deviation, min, max and count per column, in one pass."""
    if not columns:
        return {}
    types = {f.name: f.dataType for f in df.schema.fields}
    exprs = []
    for i, c in enumerate(columns):
        v = clean_values(c, types[c])
        exprs += [
            F.avg(v).alias(f"m{i}"),
            F.stddev_samp(v).alias(f"s{i}"),
            F.min(v).alias(f"lo{i}"),
            F.max(v).alias(f"hi{i}"),
            F.count(v).alias(f"n{i}"),
        ]
    row = df.agg(*exprs).first()
    return {
        c: {
            "mean": row[f"m{i}"],
            "std": row[f"s{i}"],
            "min": row[f"lo{i}"],
            "max": row[f"hi{i}"],
            "count": row[f"n{i}"],
        }
        for i, c in enumerate(columns)
    }
