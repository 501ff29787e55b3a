"""Table profiles: shape, column roles, level counts, numeric summaries, tests.

Each report is one aggregate over the table and comes back as a DataFrame
with a fixed schema. Many columns are profiled in the same pass: per-column
statistics are aggregated side by side and then turned into rows with
``inline``; per-level statistics come from ``unpivot`` followed by one
``groupBy``, whose partial aggregation collapses rows before the shuffle.
Table totals are scalar subqueries, so no report needs a join with a
one-row table or a trip through the driver.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DecimalType,
    FractionalType,
    IntegralType,
    NumericType,
    StringType,
)

from tabprep.functions.stats import is_float_type, is_missing, nan_to_null, round_half_even, two_sided_normal_p
from tabprep.operators.quantiles import column_quantiles

# Role thresholds: a number with fewer than CAT_THRESHOLD distinct values is
# categorical; a string with more than CARDINAL_THRESHOLD is high-cardinality.
CAT_THRESHOLD = 10
# Values whose kernels a task adds up at once in a density curve.
KERNEL_VALUES = 4096
CARDINAL_THRESHOLD = 20

ROLE_KEY = "key"
ROLE_OTHER = "other"
ROLE_CATEGORICAL = "categorical"
ROLE_NUMERIC = "numeric"
ROLE_HIGH_CARDINALITY = "high_cardinality"

# Percentiles of the numeric summary.
SUMMARY_PERCENTILES = (0.05, 0.10, 0.20, 0.30, 0.40, 0.50, 0.60, 0.70, 0.80, 0.90, 0.95, 0.99)


def col(name: str) -> Column:
    """A column by exact name, safe for names holding dots or spaces."""
    return F.col(f"`{name}`")


def dtype_of(df: DataFrame, name: str) -> DataType:
    return df.schema[name].dataType


def is_number_type(dtype: DataType) -> bool:
    return isinstance(dtype, (NumericType, BooleanType))


def is_text_type(dtype: DataType) -> bool:
    return isinstance(dtype, StringType)


def numeric_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    """Integer and floating-point columns, in schema order."""
    return [
        f.name
        for f in df.schema.fields
        if isinstance(f.dataType, (IntegralType, FractionalType, DecimalType)) and f.name not in exclude
    ]


def text_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    return [f.name for f in df.schema.fields if is_text_type(f.dataType) and f.name not in exclude]


def present_value(df: DataFrame, name: str) -> Column:
    """The column with NaN turned into null for floating-point types."""
    c = col(name)
    return nan_to_null(c) if is_float_type(dtype_of(df, name)) else c


def row_count(df: DataFrame) -> Column:
    """The table's row count as a scalar subquery."""
    return df.select(F.count(F.lit(1))).scalar()


def _is_countable(dtype: DataType) -> bool:
    from pyspark.sql.types import MapType

    return not isinstance(dtype, MapType)


def table_overview(df: DataFrame) -> DataFrame:
    """One row: the number of rows and the number of columns in the schema."""
    return df.agg(F.count(F.lit(1)).alias("n_rows")).select(
        "n_rows", F.lit(len(df.columns)).cast("long").alias("n_columns")
    )


def preview(df: DataFrame, order_by: Sequence[str], n: int = 5) -> DataFrame:
    """The first ``n`` rows by ``order_by``; a top-k, not a full sort."""
    return df.orderBy(*[col(c) for c in order_by]).limit(n)


def missing_profile(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Per column: position, name, Spark type name and missing count, plus the row count."""
    columns = list(columns or df.columns)
    aggs = [F.count(F.lit(1)).alias("__n")]
    for i, name in enumerate(columns):
        aggs.append(F.count_if(is_missing(col(name), dtype_of(df, name))).alias(f"__m{i}"))
    rows = F.array(
        *[
            F.struct(
                F.lit(i).cast("int").alias("position"),
                F.lit(name).alias("column"),
                F.lit(dtype_of(df, name).simpleString()).alias("dtype"),
                F.col(f"__m{i}").cast("long").alias("n_miss"),
            )
            for i, name in enumerate(columns)
        ]
    )
    return df.agg(*aggs).select(F.col("__n").alias("n_rows"), F.inline(rows))


def column_profile(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Per column: Spark type name, distinct non-null values and missing count.

    NaN counts as missing and is not a distinct value; text is compared
    exactly. Missing counts are one aggregate, distinct counts one unpivoted
    grouped count, for all columns at once; the two small results are
    joined by column name. Columns that cannot be compared (maps) get a
    null distinct count.
    """
    columns = list(columns or df.columns)
    missing = missing_profile(df, columns)
    distinct = distinct_counts(df, [c for c in columns if _is_countable(dtype_of(df, c))])
    countable = {c for c in columns if _is_countable(dtype_of(df, c))}
    n_distinct = F.when(
        F.col("column").isin(*countable) if countable else F.lit(False),
        F.coalesce(F.col("n_distinct"), F.lit(0)),
    ).cast("long")
    return missing.join(distinct, "column", "left").select(
        "n_rows", "position", "column", "dtype", n_distinct.alias("n_distinct"), "n_miss"
    )


def comparable_text(df: DataFrame, name: str) -> Column:
    """The value as text that is equal exactly when the values are equal.

    NaN becomes null and floating-point -0.0 the same text as 0.0; text is
    kept as it is, so case and spaces count.
    """
    v = present_value(df, name)
    if is_float_type(dtype_of(df, name)):
        v = F.when(v == 0, F.lit(0.0)).otherwise(v)
    return v.cast("string")


def distinct_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(column, n_distinct) for columns with at least one value.

    All columns are unpivoted into (column, value) rows and counted with two
    grouped aggregates; partial aggregation removes repeats before each
    shuffle. Several ``count_distinct`` calls side by side would instead
    copy every row once per column through an ``Expand`` with one
    projection per column, which is several times slower on wide tables.
    """
    if not columns:
        return df.sparkSession.createDataFrame([], "column string, n_distinct long")
    long_form = df.select(*[comparable_text(df, c).alias(c) for c in columns]).unpivot(
        [], list(columns), "column", "value"
    )
    pairs = long_form.where(F.col("value").isNotNull()).distinct()
    return pairs.groupBy("column").agg(F.count(F.lit(1)).cast("long").alias("n_distinct"))


def _flag_counts(df: DataFrame, columns: Sequence[str]) -> dict[str, dict]:
    """{column: {"0": rows, "1": rows}} of columns that hold only 0 and 1, from one aggregate."""
    n, *ones = df.agg(F.count(F.lit(1)), *[F.count_if(col(c) == 1) for c in columns]).first()
    return {c: {v: k for v, k in (("0", n - one), ("1", one)) if k} for c, one in zip(columns, ones)}


def small_level_counts(
    df: DataFrame, columns: Sequence[str], limit: int, estimates: dict[str, int] | None = None
) -> dict[str, dict | None]:
    """{column: {value text or None: rows}} for columns with at most about ``limit`` values.

    The counts include the null (and NaN) rows under the key None. Columns
    that clearly hold more values map to None. A HyperLogLog sketch per
    column (one grouped pass) screens the columns first; the level counts of
    the ones that may be small come from a second grouped pass and are
    collected in bounded form. The distinct values of continuous columns are
    never shuffled or collected, and decisions against thresholds up to
    ``limit`` are exact. One-hot columns need no screen and no long form: their
    ones are summed. Callers that already hold sketch estimates (from an
    aggregate they run anyway) pass them as ``estimates`` to skip the screen.
    """
    columns = [c for c in columns if _is_countable(dtype_of(df, c))]
    flags = [c for c in columns if df.schema[c].metadata.get("zero_or_one")]
    if flags:
        others = [c for c in columns if c not in flags]
        return _flag_counts(df, flags) | small_level_counts(df, others, limit, estimates)
    if not columns:
        return {}
    texts = df.select(*[comparable_text(df, c).alias(c) for c in columns])
    if estimates is None:
        long_form = texts.unpivot([], list(columns), "column", "value")
        estimates = {c: 0 for c in columns}
        for r in long_form.groupBy("column").agg(F.approx_count_distinct("value", 0.05).alias("n")).collect():
            estimates[r["column"]] = r["n"]
    # The sketch's error is far below this margin for small counts.
    cap = 2 * limit + 16
    small = [c for c in columns if estimates.get(c, 0) <= cap]
    out: dict[str, dict | None] = {c: None for c in columns}
    if not small:
        return out
    bound = (cap + 1) * len(small)
    rows = (
        texts.select(*small)
        .unpivot([], small, "column", "value")
        .groupBy("column", "value")
        .agg(F.count(F.lit(1)).alias("n"))
        .limit(bound + 1)
        .collect()
    )
    if len(rows) > bound:
        # More levels than the sketch suggested: count exactly instead.
        exact = {r["column"]: r["n_distinct"] for r in distinct_counts(df, small).collect()}
        small = [c for c in small if exact.get(c, 0) <= cap]
        return small_level_counts(df, small, limit) | {c: None for c in columns if c not in small}
    for c in small:
        out[c] = {}
    for r in rows:
        out[r["column"]][r["value"]] = r["n"]
    for c in small:
        if sum(1 for v in out[c] if v is not None) > cap:
            out[c] = None
    return out


def typed_level(value: str | None, dtype: DataType):
    """A level collected as text, back in its column's type for sorting and literals."""
    if value is None:
        return None
    if isinstance(dtype, IntegralType):
        return int(value)
    if isinstance(dtype, BooleanType):
        return value == "true"
    if isinstance(dtype, (FractionalType, DecimalType)):
        return float(value)
    return value


def sorted_typed_levels(df: DataFrame, column: str, counts: dict) -> list:
    """The non-null levels of ``counts`` in the column's own order (3 before 10)."""
    dtype = dtype_of(df, column)
    return sorted(typed_level(v, dtype) for v in counts if v is not None)


def bounded_distinct_counts(df: DataFrame, columns: Sequence[str], limit: int) -> dict[str, int | None]:
    """{column: exact distinct non-null count} for columns with at most about ``limit``
    values; None for columns that clearly hold more (see ``small_level_counts``)."""
    levels = small_level_counts(df, columns, limit)
    return {c: (None if lv is None else sum(1 for v in lv if v is not None)) for c, lv in levels.items()}


def role_expr(
    dtype: DataType,
    n_distinct: Column,
    is_key: bool,
    cat_threshold: int = CAT_THRESHOLD,
    cardinal_threshold: int = CARDINAL_THRESHOLD,
) -> Column:
    """Role of a column from its type and distinct count (thresholds are strict)."""
    if is_key:
        return F.lit(ROLE_KEY)
    if is_text_type(dtype):
        return F.when(n_distinct > cardinal_threshold, F.lit(ROLE_HIGH_CARDINALITY)).otherwise(
            F.lit(ROLE_CATEGORICAL)
        )
    if is_number_type(dtype):
        return F.when(n_distinct < cat_threshold, F.lit(ROLE_CATEGORICAL)).otherwise(F.lit(ROLE_NUMERIC))
    return F.lit(ROLE_OTHER)


def role_of(
    dtype: DataType,
    n_distinct: int | None,
    is_key: bool,
    cat_threshold: int = CAT_THRESHOLD,
    cardinal_threshold: int = CARDINAL_THRESHOLD,
) -> str:
    """Driver-side twin of ``role_expr`` for fitted column lists."""
    if is_key:
        return ROLE_KEY
    if is_text_type(dtype):
        return ROLE_HIGH_CARDINALITY if (n_distinct or 0) > cardinal_threshold else ROLE_CATEGORICAL
    if is_number_type(dtype):
        return ROLE_CATEGORICAL if (n_distinct or 0) < cat_threshold else ROLE_NUMERIC
    return ROLE_OTHER


def _with_roles(
    df: DataFrame,
    profile: DataFrame,
    key_cols: Sequence[str],
    cat_threshold: int,
    cardinal_threshold: int,
) -> Column:
    expr = None
    for name in df.columns:
        r = role_expr(dtype_of(df, name), F.col("n_distinct"), name in key_cols, cat_threshold, cardinal_threshold)
        expr = (F.when(F.col("column") == name, r)) if expr is None else expr.when(F.col("column") == name, r)
    return expr


def column_roles(
    df: DataFrame,
    key_cols: Sequence[str] = (),
    cat_threshold: int = CAT_THRESHOLD,
    cardinal_threshold: int = CARDINAL_THRESHOLD,
) -> DataFrame:
    """(column, dtype, n_distinct, role) for every column.

    key for the named key columns; other for timestamps, dates, arrays and
    structs; strings are high_cardinality above ``cardinal_threshold`` distinct
    values, else categorical; numbers are categorical below ``cat_threshold``,
    else numeric.
    """
    profile = column_profile(df)
    role = _with_roles(df, profile, key_cols, cat_threshold, cardinal_threshold)
    return profile.select("position", "column", "dtype", "n_distinct", role.alias("role")).orderBy(
        "position"
    ).drop("position")


def categorical_columns(
    df: DataFrame,
    key_cols: Sequence[str] = (),
    cat_threshold: int = CAT_THRESHOLD,
    cardinal_threshold: int = CARDINAL_THRESHOLD,
) -> list[str]:
    """Columns whose role is categorical, in schema order.

    The role only compares distinct counts with small thresholds, so the
    counts come from ``small_level_counts``: high-cardinality columns are
    screened out by sketches without counting their values.
    """
    candidates = [
        f.name
        for f in df.schema.fields
        if f.name not in key_cols and (is_text_type(f.dataType) or is_number_type(f.dataType))
    ]
    counts = bounded_distinct_counts(df, candidates, max(cat_threshold, cardinal_threshold))
    return [
        c
        for c in candidates
        if counts.get(c) is not None
        and role_of(dtype_of(df, c), counts[c], False, cat_threshold, cardinal_threshold) == ROLE_CATEGORICAL
    ]


def profile_report(
    df: DataFrame,
    key_cols: Sequence[str] = (),
    cat_threshold: int = CAT_THRESHOLD,
    cardinal_threshold: int = CARDINAL_THRESHOLD,
) -> DataFrame:
    """A first look at a table: type, distinct count, role and missing values per column."""
    profile = column_profile(df)
    role = _with_roles(df, profile, key_cols, cat_threshold, cardinal_threshold)
    return profile.select(
        "position",
        "column",
        "dtype",
        "n_distinct",
        role.alias("role"),
        "n_miss",
        round_half_even(F.try_divide(F.col("n_miss"), F.col("n_rows"))).alias("miss_ratio"),
    ).orderBy("position").drop("position")


def missing_summary(df: DataFrame, columns: Sequence[str] | None = None, places: int = 2) -> DataFrame:
    """(column, n_miss, ratio) for columns with gaps, most gaps first.

    A value is missing when null, or NaN in a floating-point column; empty
    strings are values. The ratio is rounded half to even.
    """
    profile = missing_profile(df, columns)
    return (
        profile.where(F.col("n_miss") > 0)
        .select(
            "position",
            "column",
            "n_miss",
            round_half_even(F.try_divide(F.col("n_miss"), F.col("n_rows")), places).alias("ratio"),
        )
        .orderBy(F.desc("n_miss"), "position")
        .drop("position")
    )


def category_summary(df: DataFrame, column: str) -> DataFrame:
    """(value, n, percent) per distinct non-null value, most frequent first.

    ``percent`` is 100 * n / N with N the row count, nulls included, so the
    percents fall short of 100 when the column has gaps.
    """
    total = row_count(df)
    return (
        df.groupBy(col(column).alias("value"))
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("value").isNotNull())
        .select("value", "n", (F.col("n") * F.lit(100.0) / total).alias("percent"))
        .orderBy(F.desc("n"), "value")
    )


def _as_text(df: DataFrame, name: str) -> Column:
    return present_value(df, name).cast("string")


def level_target_profile(
    df: DataFrame,
    columns: Sequence[str],
    target: str,
) -> DataFrame:
    """(column, value, n_levels, n, ratio, target_mean) per column and non-null level.

    Values are compared exactly and reported as text. ``ratio`` is the level's
    share of all rows; ``target_mean`` averages the non-null targets of the
    level's rows. The target may itself be one of the columns.
    """
    total = row_count(df)
    long_form = df.select(
        col(target).cast("double").alias("__t"),
        *[_as_text(df, c).alias(c) for c in columns],
    ).unpivot("__t", list(columns), "column", "value")
    levels = (
        long_form.where(F.col("value").isNotNull())
        .groupBy("column", "value")
        .agg(F.count(F.lit(1)).alias("n"), F.avg("__t").alias("target_mean"))
    )
    n_levels = levels.groupBy("column").agg(F.count(F.lit(1)).alias("n_levels"))
    return levels.join(n_levels, "column").select(
        "column",
        "value",
        "n_levels",
        "n",
        (F.col("n") / total).alias("ratio"),
        "target_mean",
    )


def numeric_summary(
    df: DataFrame,
    columns: Sequence[str],
    percentiles: Sequence[float] = SUMMARY_PERCENTILES,
    relative_error: float | None = None,
) -> DataFrame:
    """count, mean, sample stddev, min, max and interpolated percentiles per column.

    NaN counts as null. With ``relative_error`` the percentiles come from
    ``percentile_approx`` (bounded memory; each is an observed value whose
    rank is within that fraction of the exact one); otherwise they are exact,
    interpolated like pandas' default, from one distributed sort.
    """
    pct = F.array(*[F.lit(float(p)) for p in percentiles])
    aggs = []
    for i, name in enumerate(columns):
        v = present_value(df, name).cast("double")
        if relative_error:
            q = F.percentile_approx(v, pct, int(math.ceil(1.0 / relative_error)))
        else:
            q = F.lit(None).cast("array<double>")
        aggs.append(
            F.struct(
                F.lit(i).alias("position"),
                F.lit(name).alias("column"),
                F.count(v).alias("count"),
                F.avg(v).alias("mean"),
                F.stddev_samp(v).alias("stddev"),
                F.min(v).alias("min"),
                F.max(v).alias("max"),
                q.alias("q"),
            ).alias(f"__s{i}")
        )
    names = [f"p{int(round(p * 100)):02d}" for p in percentiles]
    stats = df.agg(*aggs).select(F.inline(F.array(*[F.col(f"__s{i}") for i in range(len(columns))])))
    if not relative_error:
        stats = stats.drop("q").join(column_quantiles(df, columns, percentiles).drop("n"), "column")
    return stats.select(
        "column",
        "count",
        "mean",
        "stddev",
        "min",
        "max",
        *[F.col("q")[j].cast("double").alias(n) for j, n in enumerate(names)],
    )


def histogram(df: DataFrame, column: str, bins: int = 20) -> DataFrame:
    """(bin, bin_lo, bin_hi, n) for ``bins`` equal-width bins from min to max.

    Bins are half-open except the last, which also holds the maximum; a
    constant column is widened by 0.5 on each side. Empty bins are kept.
    No rows when the column has no value.
    """
    v = present_value(df, column).cast("double")
    values = df.select(v.alias("v")).where(F.col("v").isNotNull())
    bounds = values.agg(F.min("v").alias("lo"), F.max("v").alias("hi"))
    lo = F.when(F.col("lo") == F.col("hi"), F.col("lo") - 0.5).otherwise(F.col("lo"))
    hi = F.when(F.col("lo") == F.col("hi"), F.col("hi") + 0.5).otherwise(F.col("hi"))
    edges = bounds.where(F.col("lo").isNotNull()).select(lo.alias("lo"), hi.alias("hi"))
    lo_s = edges.select("lo").scalar()
    hi_s = edges.select("hi").scalar()
    width = (hi_s - lo_s) / F.lit(float(bins))
    bucket = F.least(F.floor((F.col("v") - lo_s) / width) + 1, F.lit(bins)).cast("long")
    counts = values.groupBy(bucket.alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    grid = edges.select(F.explode(F.sequence(F.lit(1).cast("long"), F.lit(bins).cast("long"))).alias("bin"))
    return (
        grid.join(counts, "bin", "left")
        .select(
            "bin",
            (lo_s + (F.col("bin") - 1) * width).alias("bin_lo"),
            (lo_s + F.col("bin") * width).alias("bin_hi"),
            F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"),
        )
        .orderBy("bin")
    )


def density_curve(
    df: DataFrame, column: str, points: int = 200, bins: int = 20, prebin: int | None = None
) -> DataFrame:
    """Gaussian kernel density at ``points`` evenly spaced points from min to max.

    Scott's bandwidth h = s * n^(-1/5) with s the sample standard deviation.
    ``scaled`` multiplies the density by n and the width of one of ``bins``
    histogram bins, so it overlays histogram counts. No rows when n < 2 or h
    is 0. Values are first collapsed to (value, count). Each task then adds up the
    kernels of its values, some thousands at a time, and hands on one row per
    grid point, so that no row is repeated for the points.

    For a column with very many distinct values, ``prebin`` moves each value
    to the centre of one of that many equal bins before the kernel sums,
    capping the cost at ``prebin * points`` terms; the curve then differs
    from the exact one by at most the bin width's effect on each kernel.
    The default is exact.
    """
    v = present_value(df, column).cast("double")
    values = df.select(v.alias("v")).where(F.col("v").isNotNull())
    n, s, lo, hi = values.agg(F.count(F.lit(1)), F.stddev_samp("v"), F.min("v"), F.max("v")).first()
    if n < 2 or not s:
        return df.sparkSession.createDataFrame([], "point long, x double, density double, scaled double")
    h = s * n**-0.2
    if prebin:
        width = (hi - lo) / prebin
        slot = F.least(F.floor((F.col("v") - lo) / width), F.lit(prebin - 1))
        values = values.select((lo + (slot + 0.5) * width).alias("v"))
    grid = lo + np.arange(points) * ((hi - lo) / (points - 1))

    def add_kernels(batches):
        sums = np.zeros(points)
        for batch in batches:
            v, weight = batch.column("v").to_numpy(), batch.column("w").to_numpy()
            for start in range(0, len(v), KERNEL_VALUES):
                near = slice(start, start + KERNEL_VALUES)
                distance = (grid - v[near, None]) / h
                sums += weight[near] @ np.exp(-0.5 * distance * distance)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(points)), pa.array(sums)], ["point", "k"])

    distinct_values = values.groupBy("v").agg(F.count(F.lit(1)).cast("double").alias("w"))
    sums = distinct_values.mapInArrow(add_kernels, "point long, k double").groupBy("point").agg(F.sum("k").alias("k"))
    density = F.col("k") / F.lit(n * h * math.sqrt(2.0 * math.pi))
    return sums.select(
        "point",
        F.lit(grid.tolist())[F.col("point").cast("int")].alias("x"),
        density.alias("density"),
        (density * F.lit(n * (hi - lo) / bins)).alias("scaled"),
    ).orderBy("point")


def proportion_ztest(df: DataFrame, target: str, in_group1: Column, in_group2: Column) -> DataFrame:
    """Pooled two-sided z-test of a 0/1 target between two row groups.

    For each group x is the target sum (null adds 0) and n the row count,
    null targets included. z and p_value are null when a group is empty or
    the pooled variance is 0.
    """
    t = F.coalesce(col(target), F.lit(0))
    counts = df.agg(
        F.coalesce(F.sum(F.when(in_group1, t).otherwise(F.lit(0))), F.lit(0)).cast("long").alias("x1"),
        F.count_if(in_group1).cast("long").alias("n1"),
        F.coalesce(F.sum(F.when(in_group2, t).otherwise(F.lit(0))), F.lit(0)).cast("long").alias("x2"),
        F.count_if(in_group2).cast("long").alias("n2"),
    )
    x1, n1, x2, n2 = (F.col(c).cast("double") for c in ("x1", "n1", "x2", "n2"))
    p = F.try_divide(x1 + x2, n1 + n2)
    denom = F.sqrt(p * (1 - p) * (F.try_divide(F.lit(1.0), n1) + F.try_divide(F.lit(1.0), n2)))
    z = F.when(
        (F.col("n1") > 0) & (F.col("n2") > 0) & (denom > 0),
        (F.try_divide(x1, n1) - F.try_divide(x2, n2)) / denom,
    )
    return counts.select("x1", "n1", "x2", "n2", z.alias("z")).select(
        "x1", "n1", "x2", "n2", "z", two_sided_normal_p(F.col("z")).alias("p_value")
    )


def ztest_sql(table: str, target: str, group1: str, group2: str) -> str:
    """SQL of the pooled two-proportion z-test; the two-sided tail by Simpson's rule.

    2 * integral of the normal density from |z| to |z| + 40 over 200,000
    steps, accurate to about 1e-10 relative.
    """
    return f"""
WITH c AS (
  SELECT CAST(coalesce(sum(CASE WHEN {group1} THEN coalesce({target}, 0) ELSE 0 END), 0) AS BIGINT) AS x1,
         CAST(count(*) FILTER (WHERE {group1}) AS BIGINT) AS n1,
         CAST(coalesce(sum(CASE WHEN {group2} THEN coalesce({target}, 0) ELSE 0 END), 0) AS BIGINT) AS x2,
         CAST(count(*) FILTER (WHERE {group2}) AS BIGINT) AS n2
  FROM {table}),
p AS (SELECT *, CAST(x1 + x2 AS DOUBLE) / (n1 + n2) AS pool FROM c),
z AS (SELECT x1, n1, x2, n2,
             CASE WHEN n1 > 0 AND n2 > 0 AND pool * (1 - pool) * (1.0 / n1 + 1.0 / n2) > 0
                  THEN (CAST(x1 AS DOUBLE) / n1 - CAST(x2 AS DOUBLE) / n2)
                       / sqrt(pool * (1 - pool) * (1.0 / n1 + 1.0 / n2)) END AS z
      FROM p),
tail AS (
  SELECT 2 * sum(CASE WHEN i = 0 OR i = 200000 THEN 1 WHEN i % 2 = 1 THEN 4 ELSE 2 END
                 * exp(-0.5 * pow(abs(z.z) + i * (40.0 / 200000), 2)))
           * (40.0 / 200000) / 3 / sqrt(2 * pi()) AS pv
  FROM z, range(0, 200001) r(i) WHERE z.z IS NOT NULL)
SELECT z.x1, z.n1, z.x2, z.n2, z.z, CASE WHEN z.z IS NULL THEN NULL ELSE (SELECT pv FROM tail) END AS p_value
FROM z
"""
