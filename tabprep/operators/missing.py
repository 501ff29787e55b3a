"""Missing values: flags, their relation to a target, and imputation.

Imputers are Estimator/Model pairs. Column modes and overall medians are one
value per column and travel as literals. Group medians (say, age per name
title) are one row per group: the fit writes them as a table to the shared work
folder, and the model joins that table back on the group key, however many
groups there are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import keyword_only
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.sql import Column, DataFrame, functions as F

from tabprep.functions.stats import is_missing
from tabprep.operators.fitted import ColumnsEstimator, FittedModel, TableModel
from tabprep.operators.profile import col, dtype_of, present_value
from tabprep.operators.quantiles import column_quantiles, group_quantiles
from tabprep.session import reliable_checkpoint

FLAG_SUFFIX = "_na_flag"


def missing_flag(df: DataFrame, column: str) -> Column:
    """1 when the value is null (or NaN for floating point), else 0."""
    return is_missing(col(column), dtype_of(df, column)).cast("long")


def missing_flags(df: DataFrame, columns: Sequence[str], suffix: str = FLAG_SUFFIX) -> DataFrame:
    """Adds ``<column><suffix>`` flags in one projection."""
    return df.withColumns({f"{c}{suffix}": missing_flag(df, c) for c in columns})


def missing_target_profile(
    df: DataFrame,
    columns: Sequence[str],
    target: str,
    suffix: str = FLAG_SUFFIX,
) -> DataFrame:
    """(column, flag_column, is_missing, n_rows, target_mean, n_target) per column and flag value.

    ``target_mean`` averages non-null targets; ``n_target`` counts them. One
    unpivot and one grouped aggregate for all columns.
    """
    flags = df.select(
        col(target).cast("double").alias("__t"),
        *[missing_flag(df, c).alias(c) for c in columns],
    ).unpivot("__t", list(columns), "column", "is_missing")
    return (
        flags.groupBy("column", "is_missing")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.avg("__t").alias("target_mean"),
            F.count("__t").alias("n_target"),
        )
        .select(
            "column",
            F.concat(F.col("column"), F.lit(suffix)).alias("flag_column"),
            F.col("is_missing").cast("long").alias("is_missing"),
            "n_rows",
            "target_mean",
            "n_target",
        )
    )


def columns_with_gaps(df: DataFrame, columns: Sequence[str] | None = None) -> list[str]:
    """Columns with at least one missing value, in schema order (one aggregate)."""
    columns = list(columns or df.columns)
    row = df.agg(*[F.max(missing_flag(df, c)).alias(f"__m{i}") for i, c in enumerate(columns)]).first()
    return [c for i, c in enumerate(columns) if row[f"__m{i}"]]


def missing_correlation(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """How the gaps of each pair of columns go together.

    Returns ``column_a``, ``column_b`` (in code-point order), ``n_both`` and ``n_either``
    (rows missing both, or at least one) and ``correlation`` of the two 0/1 missing flags,
    for all columns with both missing and present values. The rows are read once and
    counted by the set of columns they miss; all pairs follow from those counts.
    """
    columns = sorted(columns or df.columns)
    gaps = F.filter(
        F.array(*[F.when(missing_flag(df, c) == 1, F.lit(i)) for i, c in enumerate(columns)]), lambda x: x.isNotNull()
    )
    patterns = reliable_checkpoint(df.groupBy(gaps.alias("gaps")).agg(F.count(F.lit(1)).alias("rows")))
    total = patterns.agg(F.sum("rows")).first()[0] or 0
    singles = patterns.select(F.explode("gaps").alias("a"), "rows").groupBy("a").agg(F.sum("rows").alias("n"))
    # One count per column.
    missing = {r.a: r.n for r in singles.collect() if r.n < total}
    some = sorted(missing)
    pairs = df.sparkSession.createDataFrame(
        [(i, j, columns[i], columns[j], missing[i], missing[j]) for k, i in enumerate(some) for j in some[k + 1 :]],
        "a int, b int, column_a string, column_b string, n_a long, n_b long",
    )
    together = (
        patterns.select(F.explode("gaps").alias("a"), "gaps", "rows")
        .select("a", F.explode("gaps").alias("b"), "rows")
        .where("a < b")
        .groupBy("a", "b")
        .agg(F.sum("rows").alias("n_both"))
    )
    n_both = F.coalesce("n_both", F.lit(0))

    def whole(c: Column) -> Column:
        return c.cast("decimal(19,0)")

    # Exact up to here: products of row counts may exceed 64 bits.
    above = (whole(F.lit(total)) * whole(n_both) - whole(F.col("n_a")) * whole(F.col("n_b"))).cast("double")
    spread = [F.sqrt(F.col(n).cast("double") * (total - F.col(n))) for n in ("n_a", "n_b")]
    correlation = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), above / (spread[0] * spread[1])))
    return pairs.join(together, ["a", "b"], "left").select(
        "column_a",
        "column_b",
        n_both.alias("n_both"),
        (F.col("n_a") + F.col("n_b") - n_both).alias("n_either"),
        correlation.alias("correlation"),
    )


# ---------------------------------------------------------------------------
# Group median imputation


def group_medians(
    df: DataFrame,
    value: str,
    group: Column | str,
    relative_error: float | None = None,
) -> DataFrame:
    """(__g, median, __rows) per non-null group over non-null, non-NaN values.

    Exact medians interpolate between the two middle values and come from one
    distributed sort. A group whose values are all missing gets a null median.
    """
    g = col(group) if isinstance(group, str) else group
    v = present_value(df, value).cast("double")
    base = df.select(g.alias("__g"), v.alias("__v")).where(F.col("__g").isNotNull())
    if relative_error:
        median = F.percentile_approx("__v", 0.5, int(1 / relative_error)).cast("double")
        return base.groupBy("__g").agg(median.alias("median"), F.count(F.lit(1)).alias("__rows"))
    return group_quantiles(base, "__v", [0.5], "__g").select(
        "__g", F.col("q")[0].alias("median"), F.col("n_rows").alias("__rows")
    )


def impute_group_median(
    df: DataFrame,
    value: str,
    group: Column | str,
    relative_error: float | None = None,
) -> DataFrame:
    """Fill missing ``value`` with its group's median, joined back on the group key.

    A row keeps its own value when present; it stays missing when its group
    key is missing or its group has no value. The median table has one row
    per group; groups holding a large share of rows are joined by broadcast
    so that no task receives all of a hot group's rows.
    """
    from tabprep.operators.joins import salted_join

    g = col(group) if isinstance(group, str) else group
    medians = group_medians(df, value, g, relative_error)
    keyed = df.withColumn("__g", g)
    joined = salted_join(keyed, medians, "__g", "__rows")
    filled = F.coalesce(present_value(df, value).cast("double"), F.col("median"))
    return joined.select(*[filled.alias(c) if c == value else col(c) for c in df.columns])


class GroupMedianImputer(ColumnsEstimator):
    """Learns per-group medians of ``valueCol`` grouped by ``groupCol``."""

    valueCol = Param(Params._dummy(), "valueCol", "column to fill", TypeConverters.toString)
    groupCol = Param(Params._dummy(), "groupCol", "grouping column", TypeConverters.toString)
    relativeError = Param(Params._dummy(), "relativeError", "0 for exact medians", TypeConverters.toFloat)

    @keyword_only
    def __init__(
        self,
        *,
        valueCol: str | None = None,
        groupCol: str | None = None,
        relativeError: float = 0.0,
    ):
        super().__init__()
        self._init_defaults()
        self._setDefault(relativeError=0.0)
        self._set(**{k: v for k, v in self._input_kwargs.items() if v is not None})

    def _fit(self, dataset: DataFrame) -> "GroupMedianImputerModel":
        value = self.getOrDefault(self.valueCol)
        group = self.getOrDefault(self.groupCol)
        medians = group_medians(
            dataset,
            value,
            group,
            self.getOrDefault(self.relativeError) or None,
        )
        return GroupMedianImputerModel.from_table(
            {"value": value, "group": group}, medians.withColumn("__g", F.col("__g").cast("string"))
        )


class GroupMedianImputerModel(TableModel):
    """Fills missing values from the fitted group medians; unseen groups stay missing."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        from tabprep.operators.joins import salted_join

        stats = self.getStats()
        value, group = stats["value"], stats["group"]
        medians = self.table(dataset.sparkSession)
        keyed = dataset.withColumn("__g", col(group).cast("string"))
        joined = salted_join(keyed, medians, "__g", "__rows")
        filled = F.coalesce(present_value(dataset, value).cast("double"), F.col("median"))
        return joined.select(*[filled.alias(c) if c == value else col(c) for c in dataset.columns])


# ---------------------------------------------------------------------------
# Mode imputation


def mode_fill_plan(
    df: DataFrame,
    columns: Sequence[str],
    max_levels: int = 10,
) -> dict[str, str]:
    """{column: mode} for the text columns that qualify for a mode fill.

    A column qualifies when its distinct values, null counted as one, number
    at most ``max_levels`` and it has a value. The mode is the most frequent
    value, ties to the smallest in code-point order. Level counts, nulls
    included, come from ``small_level_counts``: a sketch pass and one grouped
    count over the columns that may qualify.
    """
    from tabprep.operators.profile import small_level_counts

    if not columns:
        return {}
    return mode_plan_from_counts(df, small_level_counts(df, columns, max_levels), max_levels)


def mode_plan_from_counts(df: DataFrame, counts: dict[str, dict | None], max_levels: int = 10) -> dict:
    """{column: mode} from level counts that include nulls under None (see ``small_level_counts``)."""
    from tabprep.operators.profile import typed_level

    plan = {}
    for c, levels in counts.items():
        if not levels:
            continue
        present = {v: n for v, n in levels.items() if v is not None}
        n_levels = len(present) + (1 if None in levels else 0)
        if present and n_levels <= max_levels:
            dtype = dtype_of(df, c)
            top = max(present.values())
            plan[c] = min(typed_level(v, dtype) for v, n in present.items() if n == top)
    return plan


def impute_mode(df: DataFrame, columns: Sequence[str], max_levels: int = 10) -> DataFrame:
    """Fill gaps in qualifying low-cardinality text columns with their mode."""
    plan = mode_fill_plan(df, columns, max_levels)
    return fill_values(df, plan)


def fill_values(df: DataFrame, values: dict) -> DataFrame:
    """Replace nulls (and NaN in floating columns) with one literal per column."""
    if not values:
        return df
    out = []
    for c in df.columns:
        if c in values and values[c] is not None:
            out.append(F.coalesce(present_value(df, c), F.lit(values[c]).cast(dtype_of(df, c))).alias(c))
        else:
            out.append(col(c))
    return df.select(*out)


class ModeImputer(ColumnsEstimator):
    """Learns the mode of each qualifying text column (null counted as a level)."""

    maxLevels = Param(Params._dummy(), "maxLevels", "most levels, null included", TypeConverters.toInt)

    @keyword_only
    def __init__(self, *, columns: list[str] | None = None, exclude: list[str] | None = None, maxLevels: int = 10):
        super().__init__()
        self._init_defaults()
        self._setDefault(maxLevels=10)
        self._set(**{k: v for k, v in self._input_kwargs.items() if v is not None})

    def _fit(self, dataset: DataFrame) -> "ValueFillerModel":
        from tabprep.operators.profile import text_columns

        cols = self.getColumns() or text_columns(dataset, exclude=self.getExclude())
        return ValueFillerModel.from_stats(mode_fill_plan(dataset, cols, self.getOrDefault(self.maxLevels)))


class MedianImputer(ColumnsEstimator):
    """Learns each numeric column's median, to fill the gaps other steps leave.

    Columns without gaps when fitting get one too: new rows may have them. Only
    columns marked as never missing, such as one-hot columns, do without.
    """

    @keyword_only
    def __init__(self, *, columns: list[str] | None = None, exclude: list[str] | None = None):
        super().__init__()
        self._init_defaults()
        self._set(**{k: v for k, v in self._input_kwargs.items() if v is not None})

    def _fit(self, dataset: DataFrame) -> "ValueFillerModel":
        from tabprep.operators.profile import numeric_columns

        found = numeric_columns(dataset, exclude=self.getExclude())
        cols = self.getColumns() or [c for c in found if not dataset.schema[c].metadata.get("no_gaps")]
        if not cols:
            return ValueFillerModel.from_stats({})
        rows = column_quantiles(dataset, cols, [0.5]).where("n > 0").collect()
        return ValueFillerModel.from_stats({r["column"]: r["q"][0] for r in rows})


class ValueFillerModel(FittedModel):
    """Fills each column's gaps with one fitted value."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        values = {c: v for c, v in self.getStats().items() if c in dataset.columns}
        return fill_values(dataset, values)
