"""Interquartile outlier fences: find, count, select, remove and cap.

Exact quartiles are interpolated like pandas' default and come from one
distributed sort of all columns' distinct values (``operators.quantiles``); with
``relative_error`` they come from ``percentile_approx`` sketches in one
aggregate. Fitted fences are two numbers per column, so they are collected and
applied as literals: filters on them reach the Parquet scan.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark import keyword_only
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import DoubleType, FloatType

from tabprep.operators.fitted import ColumnsEstimator, FittedModel
from tabprep.operators.profile import col, numeric_columns, present_value, small_level_counts
from tabprep.operators.quantiles import column_quantiles, group_quantiles

IQR_FACTOR = 1.5


def outlier_fences(
    df: DataFrame,
    columns: Sequence[str] | None = None,
    q1: float = 0.25,
    q3: float = 0.75,
    relative_error: float | None = None,
    factor: float = IQR_FACTOR,
) -> DataFrame:
    """(column, n, q1, q3, low, up) for each column.

    n counts the non-null, non-NaN values; low = q1 - factor * (q3 - q1) and
    up = q3 + factor * (q3 - q1). All null when a column has no value.
    ``relative_error`` switches from exact to sketched quantiles.
    """
    columns = list(columns) if columns is not None else numeric_columns(df)
    if relative_error:
        stats = _sketched_quantiles(df, columns, (q1, q3), relative_error)
    else:
        stats = column_quantiles(df, columns, (q1, q3))
    lo_q = F.col("q")[0].cast("double")
    hi_q = F.col("q")[1].cast("double")
    iqr = hi_q - lo_q
    return stats.select(
        "column",
        F.col("n").cast("long").alias("n"),
        lo_q.alias("q1"),
        hi_q.alias("q3"),
        (lo_q - F.lit(factor) * iqr).alias("low"),
        (hi_q + F.lit(factor) * iqr).alias("up"),
    )


def _sketched_quantiles(
    df: DataFrame, columns: Sequence[str], probs: Sequence[float], relative_error: float
) -> DataFrame:
    """(column, n, q) for each column from one aggregate of bounded memory."""
    fractions = F.array(*[F.lit(float(p)) for p in probs])
    parts = []
    for i, name in enumerate(columns):
        v = present_value(df, name).cast("double")
        parts.append(
            F.struct(
                F.lit(name).alias("column"),
                F.count(v).alias("n"),
                F.percentile_approx(v, fractions, int(math.ceil(1.0 / relative_error))).alias("q"),
            ).alias(f"__f{i}")
        )
    return df.agg(*parts).select(F.inline(F.array(*[F.col(f"__f{i}") for i in range(len(columns))])))


def fit_fences(
    df: DataFrame,
    columns: Sequence[str] | None = None,
    q1: float = 0.25,
    q3: float = 0.75,
    relative_error: float | None = None,
) -> dict[str, tuple[float | None, float | None]]:
    """{column: (low, up)}: two numbers per column, collected to the driver."""
    rows = outlier_fences(df, columns, q1, q3, relative_error).select("column", "low", "up").collect()
    return {r["column"]: (r["low"], r["up"]) for r in rows}


def below(v: Column, low: float | None) -> Column:
    """Strictly below the fence; never null, false for a missing value or fence."""
    if low is None:
        return F.lit(False)
    return F.coalesce(v < F.lit(low), F.lit(False))


def above(v: Column, up: float | None) -> Column:
    if up is None:
        return F.lit(False)
    return F.coalesce(v > F.lit(up), F.lit(False))


def outside(df: DataFrame, column: str, fence: tuple[float | None, float | None]) -> Column:
    """True when the value lies strictly outside the fences; NaN and null never do."""
    v = present_value(df, column).cast("double")
    return below(v, fence[0]) | above(v, fence[1])


def outlier_counts(df: DataFrame, fences: dict[str, tuple[float | None, float | None]]) -> DataFrame:
    """(column, n_below, n_above, has_outliers) from one aggregate."""
    names = list(fences)
    aggs = []
    for i, name in enumerate(names):
        v = present_value(df, name).cast("double")
        low, up = fences[name]
        aggs.append(
            F.struct(
                F.lit(name).alias("column"),
                F.count_if(below(v, low)).cast("long").alias("n_below"),
                F.count_if(above(v, up)).cast("long").alias("n_above"),
            ).alias(f"__c{i}")
        )
    counts = df.agg(*aggs).select(F.inline(F.array(*[F.col(f"__c{i}") for i in range(len(names))])))
    return counts.select(
        "column", "n_below", "n_above", ((F.col("n_below") + F.col("n_above")) > 0).alias("has_outliers")
    )


def has_outliers(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Outlier counts per column against the table's own fences."""
    return outlier_counts(df, fit_fences(df, columns))


def outside_filter(df: DataFrame, column: str, fence: tuple[float | None, float | None]) -> Column:
    """``outside`` as plain comparisons that the Parquet scan can use to skip data.

    Spark orders NaN above every number, +inf included, so ``x <= +inf``
    excludes NaN without a NaN test. The result is null for a null value,
    which a filter treats as false.
    """
    low, up = fence
    c = col(column)
    parts = []
    if low is not None and not math.isnan(low):
        parts.append(c < F.lit(low))
    if up is not None and not math.isnan(up):
        above_up = c > F.lit(up)
        if isinstance(df.schema[column].dataType, (DoubleType, FloatType)):
            above_up = above_up & (c <= F.lit(float("inf")))
        parts.append(above_up)
    if not parts:
        return F.lit(False)
    expr = parts[0]
    for p in parts[1:]:
        expr = expr | p
    return expr


def outlier_rows(df: DataFrame, column: str, fence: tuple[float | None, float | None] | None = None) -> DataFrame:
    """Rows whose value lies strictly outside the column's fences, repeats kept."""
    fence = fence or fit_fences(df, [column])[column]
    return df.where(outside_filter(df, column, fence))


def outlier_keys(df: DataFrame, column: str, key: str) -> DataFrame:
    """The key values of the outlier rows: the row-index list of the report."""
    return outlier_rows(df, column).select(col(key))


def remove_outliers(df: DataFrame, column: str, fence: tuple[float | None, float | None] | None = None) -> DataFrame:
    """The complement of ``outlier_rows``: missing values and values on a fence stay."""
    fence = fence or fit_fences(df, [column])[column]
    return df.where(~outside(df, column, fence))


def capped(v: Column, low: float | None, up: float | None) -> Column:
    """The value limited to [low, up] as a double; missing stays missing.

    ``least``/``greatest`` would turn a missing value into a fence, so this
    is a ``when`` chain.
    """
    v = v.cast("double")
    expr = v
    if up is not None and not math.isnan(up):
        expr = F.when(v > F.lit(up), F.lit(up)).otherwise(expr)
    if low is not None and not math.isnan(low):
        expr = F.when(v < F.lit(low), F.lit(low)).otherwise(expr)
    return expr


def cap_outliers(
    df: DataFrame,
    columns: Sequence[str],
    fences: dict[str, tuple[float | None, float | None]] | None = None,
) -> DataFrame:
    """Replace values beyond a fence with that fence (as double); NaN becomes null."""
    fences = fences or fit_fences(df, columns)
    replaced = {c: capped(present_value(df, c), *fences[c]).alias(c) for c in columns}
    return df.select(*[replaced.get(c, col(c)) for c in df.columns])


def grouped_fences(df: DataFrame, column: str, group: str) -> DataFrame:
    """Per non-null group: n rows, fences, outlier counts and the mean capped value.

    Quartiles come from one distributed sort, so no task holds a hot group, and
    are joined back on the group key with hot groups salted across tasks.
    """
    from tabprep.operators.joins import salted_join

    v = present_value(df, column).cast("double")
    base = df.select(col(group).alias("__g"), v.alias("__v")).where(F.col("__g").isNotNull())
    q = group_quantiles(base, "__v", (0.25, 0.75), "__g").withColumnRenamed("n_rows", "__rows")
    iqr = F.col("q")[1] - F.col("q")[0]
    fences = q.select(
        "__g",
        F.col("__rows").alias("n"),
        (F.col("q")[0] - IQR_FACTOR * iqr).alias("low"),
        (F.col("q")[1] + IQR_FACTOR * iqr).alias("up"),
    )
    lim = F.when(F.col("__v") > F.col("up"), F.col("up")).when(F.col("__v") < F.col("low"), F.col("low")).otherwise(
        F.col("__v")
    )
    stats = (
        salted_join(base, fences.select("__g", "n", "low", "up"), "__g", "n", how="inner")
        .groupBy("__g")
        .agg(
            F.count_if(F.col("__v") < F.col("low")).cast("long").alias("n_below"),
            F.count_if(F.col("__v") > F.col("up")).cast("long").alias("n_above"),
            F.avg(lim).alias("mean_capped"),
        )
    )
    return fences.join(stats, "__g").select(
        F.col("__g").alias(group), "n", "low", "up", "n_below", "n_above", "mean_capped"
    )


class OutlierCapper(ColumnsEstimator):
    """Learns interquartile fences per column; the model caps values to them.

    With no ``columns`` it caps every numeric column not in ``exclude``.
    """

    relativeError = Param(
        Params._dummy(), "relativeError", "0 for exact quantiles, else the rank error", TypeConverters.toFloat
    )
    minDistinct = Param(
        Params._dummy(), "minDistinct", "cap only columns with at least this many distinct values", TypeConverters.toInt
    )

    @keyword_only
    def __init__(
        self,
        *,
        columns: list[str] | None = None,
        exclude: list[str] | None = None,
        relativeError: float = 0.0,
        minDistinct: int = 0,
    ):
        super().__init__()
        self._init_defaults()
        self._setDefault(relativeError=0.0, minDistinct=0)
        self._set(**{k: v for k, v in self._input_kwargs.items() if v is not None})

    def _fit(self, dataset: DataFrame) -> "OutlierCapperModel":
        cols = self.getColumns() or numeric_columns(dataset, exclude=self.getExclude())
        least = self.getOrDefault(self.minDistinct)
        if cols and least > 0:
            levels = small_level_counts(dataset, cols, least)
            cols = [c for c in cols if levels[c] is None or sum(1 for v in levels[c] if v is not None) >= least]
        if not cols:
            return OutlierCapperModel.from_stats({})
        fences = fit_fences(dataset, cols, relative_error=self.getOrDefault(self.relativeError) or None)
        return OutlierCapperModel.from_stats({c: list(fences[c]) for c in cols})


class OutlierCapperModel(FittedModel):
    """Caps each fitted column to its fences; other columns pass through."""

    def fences(self) -> dict[str, tuple[float | None, float | None]]:
        return {c: (f[0], f[1]) for c, f in self.getStats().items()}

    def _transform(self, dataset: DataFrame) -> DataFrame:
        fences = {c: f for c, f in self.fences().items() if c in dataset.columns}
        if not fences:
            return dataset
        return cap_outliers(dataset, list(fences), fences)
