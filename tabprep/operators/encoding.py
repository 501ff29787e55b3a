"""Category encoding and column selection.

Only short level lists reach the driver: those of at most ``maxLevels``, which
feed a projection with one expression per level, and the frequent labels of the
rare encoder, of which there are at most ``1 / threshold`` per column. The levels
of larger columns stay in a table (``tabprep.operators.dictionary``).
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import Any

from pyspark import keyword_only
from pyspark.ml import Model, PipelineModel
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import NumericType, StringType

from tabprep.operators.dictionary import LabelTableModel, LevelVectorModel, level_counts
from tabprep.operators.fitted import ColumnsEstimator, DropColumns, FittedModel
from tabprep.operators.profile import col, dtype_of, present_value, row_count, small_level_counts, sorted_typed_levels

RARE_LABEL = "Rare"
RARE_THRESHOLD = 0.01
MAX_LEVELS = 1000
# Marks one-hot columns, so that later steps need not look for gaps or other values.
DUMMY = {"no_gaps": True, "zero_or_one": True}


def sorted_levels(
    df: DataFrame, columns: Sequence[str], max_levels: int = MAX_LEVELS
) -> tuple[dict[str, list], list[str]]:
    """{column: distinct non-null values, sorted} of the columns with at most ``max_levels``, and the other columns.

    Values sort in the column's own type: numbers numerically (3 before 10), text by
    code point. Columns with many values are recognised by sketches and not counted.
    """
    counts = small_level_counts(df, list(columns), max_levels) if columns else {}
    small = {c: sorted_typed_levels(df, c, counts[c]) for c in columns if counts.get(c) is not None}
    small = {c: levels for c, levels in small.items() if len(levels) <= max_levels}
    return small, [c for c in columns if c not in small]


# ---------------------------------------------------------------------------
# Column selection


def _present_levels(counts: dict | None) -> dict:
    return {v: n for v, n in (counts or {}).items() if v is not None}


def binary_columns(df: DataFrame, exclude: Sequence[str] = ()) -> DataFrame:
    """(column) for non-numeric columns with exactly two distinct non-null values.

    Columns are screened with sketches first (``small_level_counts``), so
    high-cardinality columns are never counted value by value.
    """
    candidates = [
        f.name
        for f in df.schema.fields
        if not isinstance(f.dataType, NumericType) and f.name not in exclude
    ]
    levels = small_level_counts(df, candidates, 2)
    found = [(c,) for c in candidates if levels.get(c) is not None and len(_present_levels(levels[c])) == 2]
    return df.sparkSession.createDataFrame(found, "column string")


def one_hot_candidates(df: DataFrame, exclude: Sequence[str] = (), low: int = 3, high: int = 10) -> DataFrame:
    """(column, n_distinct) for columns of any type with ``low``..``high`` distinct values."""
    cols = [c for c in df.columns if c not in exclude]
    levels = small_level_counts(df, cols, high)
    found = []
    for c in cols:
        if levels.get(c) is not None:
            k = len(_present_levels(levels[c]))
            if low <= k <= high:
                found.append((c, k))
    return df.sparkSession.createDataFrame(found, "column string, n_distinct long")


def near_constant_columns(df: DataFrame, threshold: float = RARE_THRESHOLD, exclude: Sequence[str] = ()) -> DataFrame:
    """(column, minority_ratio) for two-valued columns whose rarer value covers < threshold of rows.

    The level counts that find the two-valued columns also hold the rarer
    value's row count; N is the table's row count, nulls included.
    """
    cols = [c for c in df.columns if c not in exclude]
    levels = small_level_counts(df, cols, 2)
    found = []
    for c in cols:
        present = _present_levels(levels.get(c))
        if levels.get(c) is not None and len(present) == 2:
            total = sum((levels[c] or {}).values())
            ratio = min(present.values()) / total
            if ratio < threshold:
                found.append((c, ratio))
    return df.sparkSession.createDataFrame(found, "column string, minority_ratio double")


def drop_near_constant(df: DataFrame, threshold: float = RARE_THRESHOLD, keep: Sequence[str] = ()) -> DataFrame:
    """The table without its near-constant two-valued columns; ``keep`` columns always stay."""
    found = [r["column"] for r in near_constant_columns(df, threshold, exclude=keep).collect()]
    return df.select(*[col(c) for c in df.columns if c not in found])


class NearConstantDropper(ColumnsEstimator):
    """Learns which two-valued columns are near-constant; the model drops them."""

    threshold = Param(Params._dummy(), "threshold", "least share of rows of the rarer value", TypeConverters.toFloat)

    @keyword_only
    def __init__(self, *, exclude: list[str] | None = None, threshold: float = RARE_THRESHOLD):
        super().__init__()
        self._init_defaults()
        self._setDefault(threshold=RARE_THRESHOLD)
        self._set(**{k: v for k, v in self._input_kwargs.items() if v is not None})

    def _fit(self, dataset: DataFrame) -> DropColumns:
        found = near_constant_columns(dataset, self.getOrDefault(self.threshold), self.getExclude())
        return DropColumns(columns=[r["column"] for r in found.collect()])


# ---------------------------------------------------------------------------
# Label encoding


def label_code(c: Column, levels: Sequence[Any]) -> Column:
    """Rank of the value among ``levels`` (0-based); null gets len(levels), unseen gets null."""
    expr = F.when(c.isNull(), F.lit(len(levels)))
    for i, v in enumerate(levels):
        expr = expr.when(c == F.lit(v), F.lit(i))
    return expr.cast("long")


def label_encode(df: DataFrame, columns: Sequence[str], levels: dict[str, list] | None = None) -> DataFrame:
    """Replace each column by the rank of its value in sorted order, null last.

    The levels of a column with more than ``MAX_LEVELS`` of them are numbered by a
    distributed sort and joined back, so any number can be encoded.
    """
    large: list[str] = []
    if levels is None:
        levels, large = sorted_levels(df, columns)
    encoded = df.select(
        *[label_code(present_value(df, c), levels[c]).alias(c) if c in levels else col(c) for c in df.columns]
    )
    return LabelTableModel.learn(df, large).transform(encoded) if large else encoded


class LabelEncoder(ColumnsEstimator):
    """Learns sorted levels per column; the model maps values to their rank."""

    maxLevels = Param(
        Params._dummy(), "maxLevels", "most levels kept in the plan; a column with more gets a table", TypeConverters.toInt
    )

    @keyword_only
    def __init__(
        self, *, columns: list[str] | None = None, exclude: list[str] | None = None, maxLevels: int = MAX_LEVELS
    ):
        super().__init__()
        self._init_defaults()
        self._setDefault(maxLevels=MAX_LEVELS)
        self._set(**{k: v for k, v in self._input_kwargs.items() if v is not None})

    def _fit(self, dataset: DataFrame) -> Model:
        small, large = sorted_levels(dataset, self.getColumns(), self.getOrDefault(self.maxLevels))
        model = LabelEncoderModel.from_stats(small)
        return PipelineModel(stages=[model, LabelTableModel.learn(dataset, large)]) if large else model


class LabelEncoderModel(FittedModel):
    """Integer codes from fitted levels: missing gets the level count, unseen values null."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        levels = {c: v for c, v in self.getStats().items() if c in dataset.columns}
        return label_encode(dataset, list(levels), levels)


# ---------------------------------------------------------------------------
# Rare label merging


def frequent_labels(
    df: DataFrame, columns: Sequence[str], threshold: float = RARE_THRESHOLD
) -> dict[str, list[str]]:
    """{column: labels whose share of all rows is at least ``threshold``}; at most 1/threshold each."""
    if not columns:
        return {}
    total = row_count(df)
    keep = level_counts(df, columns).where(~(F.col("n") / total < F.lit(threshold)))
    out: dict[str, list[str]] = {c: [] for c in columns}
    for r in keep.select("column", "value").collect():
        out[r["column"]].append(r["value"])
    return {c: sorted(v) for c, v in out.items()}


def merge_rare(c: Column, keep: Sequence[str], label: str = RARE_LABEL) -> Column:
    """Values outside ``keep`` become ``label``; missing stays missing."""
    return F.when(c.isNull(), c).when(c.isin(*keep), c).otherwise(F.lit(label)) if keep else F.when(
        c.isNotNull(), F.lit(label)
    )


def rare_encode(
    df: DataFrame,
    columns: Sequence[str] | None = None,
    threshold: float = RARE_THRESHOLD,
    keep: dict[str, list[str]] | None = None,
    label: str = RARE_LABEL,
) -> DataFrame:
    """In each text column, labels held by under ``threshold`` of all rows become ``label``."""
    columns = list(columns) if columns is not None else [
        f.name for f in df.schema.fields if isinstance(f.dataType, StringType)
    ]
    keep = keep if keep is not None else frequent_labels(df, columns, threshold)
    return df.select(
        *[merge_rare(col(c), keep[c], label).alias(c) if c in keep else col(c) for c in df.columns]
    )


class RareEncoder(ColumnsEstimator):
    """Learns the frequent labels of each text column; the model merges the rest."""

    threshold = Param(Params._dummy(), "threshold", "least share of rows to keep a label", TypeConverters.toFloat)

    @keyword_only
    def __init__(
        self, *, columns: list[str] | None = None, exclude: list[str] | None = None, threshold: float = RARE_THRESHOLD
    ):
        super().__init__()
        self._init_defaults()
        self._setDefault(threshold=RARE_THRESHOLD)
        self._set(**{k: v for k, v in self._input_kwargs.items() if v is not None})

    def _fit(self, dataset: DataFrame) -> "RareEncoderModel":
        from tabprep.operators.profile import text_columns

        cols = self.getColumns() or text_columns(dataset, exclude=self.getExclude())
        return RareEncoderModel.from_stats(frequent_labels(dataset, cols, self.getOrDefault(self.threshold)))


class RareEncoderModel(FittedModel):
    """Merges labels not kept at fit time, unseen ones included, into ``Rare``."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        keep = {c: v for c, v in self.getStats().items() if c in dataset.columns}
        return rare_encode(dataset, list(keep), keep=keep)


# ---------------------------------------------------------------------------
# One-hot encoding


def dummy_name(column: str, value: Any) -> str:
    """``<column>_<value>``; whole floats print as integers."""
    if isinstance(value, float) and value.is_integer():
        value = int(value)
    return f"{column}_{value}"


def check_names(names: Sequence[tuple[str, str]]) -> None:
    """Raise when two columns, given as (name, origin), would share a name.

    Names that differ only in case count as equal, as in column references.
    """
    seen: dict[str, str] = {}
    for name, origin in names:
        if name.lower() in seen:
            raise ValueError(f"{seen[name.lower()]} and {origin} would both be named {name!r}")
        seen[name.lower()] = origin


def one_hot_encode(
    df: DataFrame,
    columns: Sequence[str],
    levels: dict[str, list] | None = None,
    drop_first: bool = True,
    dot: str = ".",
) -> DataFrame:
    """One 0/1 column ``<column>_<level>`` per sorted level, less the first.

    Untouched columns come first, then the dummies, all in one projection.
    A missing or unseen value gives zeros in every dummy. Two columns that would
    get the same name are an error that names both. ``dot`` stands for dots in
    the names, which some ``pyspark.ml`` stages cannot read.

    No table holds a column for each of millions of levels: a column with more than
    ``MAX_LEVELS`` becomes one sparse vector with the same entries in the same order,
    under the column's own name.
    """
    large: list[str] = []
    if levels is None:
        levels, large = sorted_levels(df, columns)
    kept = [col(c) for c in df.columns if c not in levels]
    named = [(c, f"column {c!r}") for c in df.columns if c not in levels]
    dummies = []
    for c in columns:
        if c not in levels:
            continue
        v = present_value(df, c)
        for level in levels[c][1 if drop_first else 0 :]:
            name = dummy_name(c, level).replace(".", dot)
            named.append((name, f"value {level!r} of column {c!r}"))
            dummies.append(F.coalesce(v == F.lit(level), F.lit(False)).cast("long").alias(name, metadata=DUMMY))
    check_names(named)
    encoded = df.select(*kept, *dummies)
    return LevelVectorModel.learn(df, large, drop_first=drop_first).transform(encoded) if large else encoded


class OneHotEncoder(ColumnsEstimator):
    """Learns sorted levels; the model writes named dummy columns, dropping the first level."""

    dropFirst = Param(Params._dummy(), "dropFirst", "leave out the first level", TypeConverters.toBoolean)
    maxLevels = Param(
        Params._dummy(), "maxLevels", "most levels spelled out; a column with more gets a vector", TypeConverters.toInt
    )

    @keyword_only
    def __init__(
        self,
        *,
        columns: list[str] | None = None,
        exclude: list[str] | None = None,
        dropFirst: bool = True,
        maxLevels: int = MAX_LEVELS,
    ):
        super().__init__()
        self._init_defaults()
        self._setDefault(dropFirst=True, maxLevels=MAX_LEVELS)
        self._set(**{k: v for k, v in self._input_kwargs.items() if v is not None})

    def _fit(self, dataset: DataFrame) -> Model:
        small, large = sorted_levels(dataset, self.getColumns(), self.getOrDefault(self.maxLevels))
        drop_first = self.getOrDefault(self.dropFirst)
        columns = [c for c in self.getColumns() if c in small]
        model = OneHotEncoderModel.from_stats({"columns": columns, "levels": small, "drop_first": drop_first})
        if not large:
            return model
        return PipelineModel(stages=[model, LevelVectorModel.learn(dataset, large, drop_first=drop_first)])


class OneHotEncoderModel(FittedModel):
    def _transform(self, dataset: DataFrame) -> DataFrame:
        s = self.getStats()
        cols = [c for c in s["columns"] if c in dataset.columns]
        return one_hot_encode(dataset, cols, {c: s["levels"][c] for c in cols}, s["drop_first"], s.get("dot", "."))


def truncate_to_long(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Cast columns to bigint, dropping the fraction toward zero; NaN becomes null.

    A column of text is an error that names it: it has no whole numbers to keep.
    """
    columns = list(columns) if columns is not None else list(df.columns)
    text = [c for c in columns if isinstance(dtype_of(df, c), StringType)]
    if text:
        raise ValueError(f"cannot truncate text to whole numbers: {', '.join(text)}")
    return df.select(
        *[present_value(df, c).try_cast("long").alias(c) if c in columns else col(c) for c in df.columns]
    )
