"""Feature recipes: raw table to an all-integer, model-ready matrix.

The recipe follows the classic order of tabular preparation:

1. derive row features (for passengers: titles, family size, flags, bands);
2. drop columns that are not features by type (timestamps, arrays, maps);
3. cap outliers in numeric-role columns to their interquartile fences;
4. drop columns replaced by derived ones (cabin, ticket, name);
5. fill ages with the median of the passenger's title, then recompute the
   age features;
6. fill gaps in low-cardinality text columns with the mode;
7. label-encode two-valued text columns;
8. merge labels held by under 1% of rows into ``Rare``;
9. one-hot encode columns with 3 to 10 levels, first level dropped;
10. label-encode any text column still left, fill remaining numeric gaps
    with the column median, and truncate everything to bigint.

A recipe for models can add quantile groups before the first fit, and drop
near-constant columns and scale the continuous ones instead of truncating.

It is a ``pyspark.ml.Pipeline``: each stage is fitted on the output of the
ones before it, the fitted ``PipelineModel`` saves and loads as a whole, and
it applies unchanged to new rows (unseen labels become ``Rare``, unseen
titles keep a gap that the median fill closes). Only bounded statistics reach
the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace

from pyspark import StorageLevel, keyword_only
from pyspark.ml import Estimator, Model, Pipeline, PipelineModel
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import BooleanType, NumericType, StringType

from tabprep.operators import encoding, missing, outliers, scaling
from tabprep.operators.encoding import LabelEncoder, LabelEncoderModel, OneHotEncoderModel
from tabprep.operators.fitted import ColumnsEstimator, DropColumns, HasColumns, StatelessTransformer
from tabprep.operators.profile import (
    bounded_distinct_counts,
    col,
    numeric_columns,
    present_value,
    small_level_counts,
    sorted_typed_levels,
)
from tabprep.plans.features import AgeFeatures, DeckFeature, PassengerFeatures
from tabprep.sources.tables import APPLICATION_KEY, APPLICATION_TARGET, PASSENGER_KEY, PASSENGER_TARGET


class KeepFeatureTypes(StatelessTransformer, HasColumns):
    """Keeps numeric, boolean and text columns plus the named ones; drops the rest."""

    @keyword_only
    def __init__(self, *, columns: list[str] | None = None):
        super().__init__()
        self._setDefault(columns=[])
        self._set(**{k: v for k, v in self._input_kwargs.items() if v is not None})

    def _transform(self, dataset: DataFrame) -> DataFrame:
        keep = set(self.getColumns())
        return dataset.select(
            *[
                col(f.name)
                for f in dataset.schema.fields
                if f.name in keep or isinstance(f.dataType, (NumericType, BooleanType, StringType))
            ]
        )


class TruncateToLong(StatelessTransformer, HasColumns):
    """Casts every column but the named ones to bigint, truncating toward zero."""

    @keyword_only
    def __init__(self, *, columns: list[str] | None = None):
        super().__init__()
        self._setDefault(columns=[])
        self._set(**{k: v for k, v in self._input_kwargs.items() if v is not None})

    def _transform(self, dataset: DataFrame) -> DataFrame:
        skip = set(self.getColumns())
        text = [f.name for f in dataset.schema.fields if f.name not in skip and isinstance(f.dataType, StringType)]
        if text:
            raise ValueError(f"cannot truncate text to whole numbers: {', '.join(text)}")
        out = []
        for f in dataset.schema.fields:
            if f.name in skip:
                out.append(col(f.name))
            else:
                v = present_value(dataset, f.name)
                if isinstance(f.dataType, BooleanType):
                    v = v.cast("int")
                out.append(v.try_cast("long").alias(f.name))
        return dataset.select(*out)


class ModeFillAndBinaryEncoder(ColumnsEstimator):
    """Fills gaps in small text columns with their mode, then label-encodes the
    non-numeric columns holding exactly two values.

    Filling a gap with an existing value leaves a column's non-null values
    unchanged, so both choices come from one set of level counts (a sketch
    pass and one grouped count) instead of one set each.
    """

    maxLevels = Param(Params._dummy(), "maxLevels", "most levels for a mode fill, null included", TypeConverters.toInt)

    @keyword_only
    def __init__(self, *, exclude: list[str] | None = None, maxLevels: int = 10):
        super().__init__()
        self._init_defaults()
        self._setDefault(maxLevels=10)
        self._set(**{k: v for k, v in self._input_kwargs.items() if v is not None})

    def _fit(self, dataset: DataFrame) -> PipelineModel:
        most = self.getOrDefault(self.maxLevels)
        candidates = [
            f.name
            for f in dataset.schema.fields
            if not isinstance(f.dataType, NumericType) and f.name not in self.getExclude()
        ]
        levels = small_level_counts(dataset, candidates, max(most, 2))
        text = {c: levels.get(c) for c in candidates if isinstance(dataset.schema[c].dataType, StringType)}
        fill = missing.mode_plan_from_counts(dataset, text, most)
        binary = {}
        for c in candidates:
            if levels.get(c) is not None:
                values = sorted_typed_levels(dataset, c, levels[c])
                if len(values) == 2:
                    binary[c] = values
        return PipelineModel(
            stages=[missing.ValueFillerModel.from_stats(fill), LabelEncoderModel.from_stats(binary)]
        )


class RemainingTextEncoder(ColumnsEstimator):
    """Label-encodes every text column still present, so the matrix is all numbers."""

    @keyword_only
    def __init__(self, *, exclude: list[str] | None = None):
        super().__init__()
        self._init_defaults()
        self._set(**{k: v for k, v in self._input_kwargs.items() if v is not None})

    def _fit(self, dataset: DataFrame) -> Model:
        cols = [
            f.name
            for f in dataset.schema.fields
            if isinstance(f.dataType, StringType) and f.name not in self.getExclude()
        ]
        return LabelEncoder(columns=cols).fit(dataset)


class OneHotByLevelCount(ColumnsEstimator):
    """One-hot encodes every column with ``low``..``high`` distinct values (any type)."""

    low = Param(Params._dummy(), "low", "fewest levels", TypeConverters.toInt)
    high = Param(Params._dummy(), "high", "most levels", TypeConverters.toInt)

    @keyword_only
    def __init__(self, *, exclude: list[str] | None = None, low: int = 3, high: int = 10):
        super().__init__()
        self._init_defaults()
        self._setDefault(low=3, high=10)
        self._set(**{k: v for k, v in self._input_kwargs.items() if v is not None})

    def _fit(self, dataset: DataFrame) -> OneHotEncoderModel:
        lo, hi = self.getOrDefault(self.low), self.getOrDefault(self.high)
        cand = [c for c in dataset.columns if c not in self.getExclude()]
        found = small_level_counts(dataset, cand, hi)
        levels = {}
        for c in cand:
            if found.get(c) is not None:
                values = sorted_typed_levels(dataset, c, found[c])
                if lo <= len(values) <= hi:
                    levels[c] = values
        cols = [c for c in cand if c in levels]
        return OneHotEncoderModel.from_stats({"columns": cols, "levels": levels, "drop_first": True, "dot": "_"})


class ContinuousScaler(ColumnsEstimator):
    """Scales the numeric columns with at least ``minDistinct`` values to mean 0 and deviation 1."""

    minDistinct = Param(Params._dummy(), "minDistinct", "fewest values of a scaled column", TypeConverters.toInt)

    @keyword_only
    def __init__(self, *, exclude: list[str] | None = None, minDistinct: int = 10):
        super().__init__()
        self._init_defaults()
        self._setDefault(minDistinct=10)
        self._set(**{k: v for k, v in self._input_kwargs.items() if v is not None})

    def _fit(self, dataset: DataFrame) -> scaling.StandardScalerModel:
        least = self.getOrDefault(self.minDistinct)
        columns = numeric_columns(dataset, exclude=self.getExclude())
        counts = bounded_distinct_counts(dataset, columns, least)
        continuous = [c for c in columns if counts[c] is None or counts[c] >= least]
        return scaling.StandardScaler(columns=continuous).fit(dataset)


@dataclass(frozen=True)
class RecipeSpec:
    """What the recipe needs to know about a table."""

    table: str
    key: str
    target: str
    # Numeric columns that name things: features, but not measures to cap.
    identifiers: tuple = ()
    derive: tuple = ()
    drop_after_capping: tuple = ()
    group_fill: tuple | None = None
    refresh: tuple = ()
    rare_threshold: float = 0.01
    one_hot_range: tuple = (3, 10)
    cap_min_distinct: int = 10
    mode_max_levels: int = 10
    truncate: bool = True
    relative_error: float = 0.0
    # Columns that get a quantile group as a further feature, and two last steps for models.
    quantile_groups: tuple = ()
    drop_near_constant: bool = False
    scale: bool = False


PASSENGER_RECIPE = RecipeSpec(
    table="passenger_manifest",
    key=PASSENGER_KEY,
    target=PASSENGER_TARGET,
    identifiers=("voyage_id",),
    derive=("passenger_features",),
    drop_after_capping=("cabin", "ticket", "name"),
    group_fill=("age", "new_name_title"),
    refresh=("age_features",),
)

APPLICATION_RECIPE = RecipeSpec(table="loan_applications", key=APPLICATION_KEY, target=APPLICATION_TARGET)

# For models: the deck and the fare group are features too, rare flags go, measures are scaled.
PASSENGER_MODEL_RECIPE = replace(
    PASSENGER_RECIPE,
    derive=("passenger_features", "deck_feature"),
    quantile_groups=("fare",),
    drop_near_constant=True,
    scale=True,
    truncate=False,
)

_NAMED_STAGES = {"passenger_features": PassengerFeatures, "age_features": AgeFeatures, "deck_feature": DeckFeature}


# Costly for every later fit to repeat: the first joins a table, the second multiplies the columns.
KEPT_AFTER = (missing.GroupMedianImputer, OneHotByLevelCount)


def head_stages(spec: RecipeSpec) -> list:
    """The stateless first stages: derive features, keep feature types, drop replaced columns.

    Dropping the replaced text columns before capping gives the same result
    as dropping them after it (capping reads numeric columns only) and keeps
    them out of every later fit.
    """
    fixed = [spec.key, spec.target]
    stages: list = [_NAMED_STAGES[name]() for name in spec.derive]
    stages.append(KeepFeatureTypes(columns=fixed))
    if spec.drop_after_capping:
        stages.append(DropColumns(columns=list(spec.drop_after_capping)))
    return stages


def fitted_stages(spec: RecipeSpec) -> list:
    """The stages that learn statistics, in order."""
    fixed = [spec.key, spec.target]
    stages: list = [scaling.QuantileBinner(columns=list(spec.quantile_groups))] if spec.quantile_groups else []
    stages += [
        outliers.OutlierCapper(
            exclude=[*fixed, *spec.identifiers],
            minDistinct=spec.cap_min_distinct,
            relativeError=spec.relative_error,
        )
    ]
    if spec.group_fill:
        value, group = spec.group_fill
        stages.append(
            missing.GroupMedianImputer(
                valueCol=value,
                groupCol=group,
                relativeError=spec.relative_error,
            )
        )
    stages += [_NAMED_STAGES[name]() for name in spec.refresh]
    stages.append(ModeFillAndBinaryEncoder(exclude=fixed, maxLevels=spec.mode_max_levels))
    stages.append(encoding.RareEncoder(exclude=fixed, threshold=spec.rare_threshold))
    low, high = spec.one_hot_range
    stages.append(OneHotByLevelCount(exclude=fixed, low=low, high=high))
    stages.append(RemainingTextEncoder(exclude=fixed))
    stages.append(missing.MedianImputer(exclude=fixed))
    if spec.drop_near_constant:
        stages.append(encoding.NearConstantDropper(exclude=fixed, threshold=spec.rare_threshold))
    if spec.scale:
        stages.append(ContinuousScaler(exclude=fixed))
    if spec.truncate:
        stages.append(TruncateToLong(columns=fixed))
    return stages


def recipe_stages(spec: RecipeSpec) -> list:
    """All of the recipe's stages for ``spec``, unfitted."""
    return head_stages(spec) + fitted_stages(spec)


def feature_recipe(spec: RecipeSpec) -> Pipeline:
    return Pipeline(stages=recipe_stages(spec))


@contextmanager
def recipe_fitted_on(df: DataFrame, spec: RecipeSpec) -> Iterator[tuple[PipelineModel, DataFrame]]:
    """The recipe fitted on ``df``, and the rows of ``df`` as it prepares them.

    Statistics are learned from these rows only. The output of the stateless head,
    and of the stages in ``KEPT_AFTER``, is computed once and kept (memory, then
    local disk), so neither a later fit nor the prepared rows repeat the stages
    before it. It is released at the end of the block: read the rows inside.
    Lost blocks are recomputed from the source, so losing an executor costs time,
    not results.
    """
    head = head_stages(spec)
    rows = kept = PipelineModel(stages=head).transform(df).persist(StorageLevel.MEMORY_AND_DISK)
    done: DataFrame | None = None
    fitted = []
    try:
        for stage in fitted_stages(spec):
            fitted.append(stage.fit(rows) if isinstance(stage, Estimator) else stage)
            rows = fitted[-1].transform(rows)
            if isinstance(stage, KEPT_AFTER):
                if done is not None:
                    done.unpersist()
                done, kept = kept, rows.persist(StorageLevel.MEMORY_AND_DISK)
        yield PipelineModel(stages=[*head, *fitted]), rows
    finally:
        kept.unpersist()
        if done is not None:
            done.unpersist()


def fit_recipe(df: DataFrame, spec: RecipeSpec) -> PipelineModel:
    """Fit the recipe on ``df``; statistics are learned from these rows only."""
    with recipe_fitted_on(df, spec) as (model, _):
        return model


def feature_names(matrix: DataFrame, spec: RecipeSpec) -> list[str]:
    """Feature columns of a prepared matrix: all but the key and the target."""
    return [c for c in matrix.columns if c not in (spec.key, spec.target)]


# ---------------------------------------------------------------------------
# Cleaning statistics learned on one table and applied to another


class ModeOf(ColumnsEstimator):
    """Learns the mode of each named column (ties to the smallest value)."""

    @keyword_only
    def __init__(self, *, columns: list[str] | None = None):
        super().__init__()
        self._init_defaults()
        self._set(**{k: v for k, v in self._input_kwargs.items() if v is not None})

    def _fit(self, dataset: DataFrame) -> missing.ValueFillerModel:
        cols = self.getColumns()
        row = dataset.agg(*[F.mode(col(c), deterministic=True).alias(c) for c in cols]).first()
        return missing.ValueFillerModel.from_stats({c: row[c] for c in cols if row[c] is not None})


def passenger_cleaning() -> Pipeline:
    """Age and fare fences, title age medians (of capped ages) and the port mode.

    Expects a ``title`` column (see ``extract_title``).
    """
    return Pipeline(
        stages=[
            outliers.OutlierCapper(columns=["age", "fare"]),
            missing.GroupMedianImputer(valueCol="age", groupCol="title"),
            ModeOf(columns=["embarked"]),
        ]
    )


def fit_passenger_cleaning(labeled: DataFrame) -> PipelineModel:
    return passenger_cleaning().fit(labeled)


def stage_summary(model: PipelineModel) -> list[tuple[str, str]]:
    """(stage class, fitted statistics) per stage, for reports and logs."""
    out = []
    for stage in model.stages:
        stats = stage.getOrDefault(stage.stats) if stage.hasParam("stats") else ""
        out.append((type(stage).__name__, stats))
    return out
