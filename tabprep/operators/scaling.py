"""Standard scaling and quantile binning."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import keyword_only
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.sql import Column, DataFrame, functions as F

from tabprep.operators.fitted import ColumnsEstimator, FittedModel
from tabprep.operators.profile import col, present_value
from tabprep.operators.quantiles import column_quantiles


def fit_moments(df: DataFrame, columns: Sequence[str]) -> dict[str, tuple[float | None, float | None]]:
    """{column: (mean, population standard deviation)} over non-null, non-NaN values."""
    aggs = []
    for i, c in enumerate(columns):
        v = present_value(df, c).cast("double")
        aggs += [F.avg(v).alias(f"__m{i}"), F.stddev_pop(v).alias(f"__s{i}")]
    row = df.agg(*aggs).first()
    return {c: (row[f"__m{i}"], row[f"__s{i}"]) for i, c in enumerate(columns)}


def scaled(v: Column, mean: float | None, sd: float | None) -> Column:
    """(v - mean) / sd; 0 when sd is 0; null for a missing value."""
    if mean is None:
        return F.lit(None).cast("double")
    centred = v.cast("double") - F.lit(mean)
    if not sd:
        return F.when(v.isNotNull(), F.lit(0.0))
    return centred / F.lit(sd)


def standard_scale(
    df: DataFrame, columns: Sequence[str], moments: dict[str, tuple[float | None, float | None]] | None = None
) -> DataFrame:
    """Centre and scale columns to zero mean and unit population standard deviation."""
    moments = moments or fit_moments(df, columns)
    return df.select(
        *[scaled(present_value(df, c), *moments[c]).alias(c) if c in moments else col(c) for c in df.columns]
    )


class StandardScaler(ColumnsEstimator):
    """Learns mean and population standard deviation; the model scales to z-scores."""

    @keyword_only
    def __init__(self, *, columns: list[str] | None = None, exclude: list[str] | None = None):
        super().__init__()
        self._init_defaults()
        self._set(**{k: v for k, v in self._input_kwargs.items() if v is not None})

    def _fit(self, dataset: DataFrame) -> "StandardScalerModel":
        return StandardScalerModel.from_stats({c: list(m) for c, m in fit_moments(dataset, self.getColumns()).items()})


class StandardScalerModel(FittedModel):
    def _transform(self, dataset: DataFrame) -> DataFrame:
        moments = {c: tuple(m) for c, m in self.getStats().items() if c in dataset.columns}
        return standard_scale(dataset, list(moments), moments)


def fit_quantile_edges(
    df: DataFrame, column: str, k: int = 4, relative_error: float | None = None
) -> list[float]:
    """The distinct inner edges of ``k`` quantile bins (equal edges merged)."""
    probs = [i / k for i in range(1, k)]
    if relative_error:
        v = present_value(df, column).cast("double")
        fractions = F.array(*[F.lit(p) for p in probs])
        edges = df.agg(F.percentile_approx(v, fractions, int(1 / relative_error))).first()[0]
    else:
        edges = column_quantiles(df, [column], probs).first()["q"]
    return sorted(set(float(e) for e in edges)) if edges else []


def bin_index(v: Column, edges: Sequence[float]) -> Column:
    """Number of edges strictly below the value: right-closed bins numbered from 0."""
    total = F.lit(0)
    for e in edges:
        total = total + (v > F.lit(e)).cast("long")
    return F.when(v.isNotNull(), total.cast("long"))


def quantile_bin(
    df: DataFrame, column: str, k: int = 4, output: str | None = None, edges: Sequence[float] | None = None
) -> DataFrame:
    """Adds the column's quantile bin (0..k-1); missing values stay missing."""
    edges = list(edges) if edges is not None else fit_quantile_edges(df, column, k)
    return df.withColumn(output or f"{column}_bin", bin_index(present_value(df, column).cast("double"), edges))


class QuantileBinner(ColumnsEstimator):
    """Learns quantile edges per column; the model adds ``<column>_bin``."""

    numBins = Param(Params._dummy(), "numBins", "number of quantile bins", TypeConverters.toInt)

    @keyword_only
    def __init__(self, *, columns: list[str] | None = None, numBins: int = 4):
        super().__init__()
        self._init_defaults()
        self._setDefault(numBins=4)
        self._set(**{k: v for k, v in self._input_kwargs.items() if v is not None})

    def _fit(self, dataset: DataFrame) -> "QuantileBinnerModel":
        k = self.getOrDefault(self.numBins)
        return QuantileBinnerModel.from_stats({c: fit_quantile_edges(dataset, c, k) for c in self.getColumns()})


class QuantileBinnerModel(FittedModel):
    def _transform(self, dataset: DataFrame) -> DataFrame:
        out = dataset
        for c, edges in self.getStats().items():
            out = quantile_bin(out, c, edges=edges)
        return out
