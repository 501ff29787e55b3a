"""The ten derived passenger features, as one projection and as an ML stage."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from tabprep.functions import scalars as S
from tabprep.operators.fitted import StatelessTransformer

# Derived feature names, in the order they are added.
DERIVED_FEATURES = (
    "new_cabin_bool",
    "new_name_letter_count",
    "new_name_word_count",
    "new_name_dr",
    "new_name_title",
    "new_family_size",
    "new_age_pclass",
    "new_isalone",
    "new_cat_age",
    "new_cat_age_sex",
)

# Features that depend on age, recomputed after ages are filled.
AGE_FEATURES = ("new_age_pclass", "new_cat_age", "new_cat_age_sex")


def derived_feature_columns(prefix: str = "") -> dict[str, Column]:
    """{feature: expression} over the raw passenger columns."""

    def c(name: str) -> Column:
        return F.col(prefix + name)

    return {
        "new_cabin_bool": S.presence_flag(c("cabin")),
        "new_name_letter_count": S.char_count(c("name")),
        "new_name_word_count": S.word_count(c("name")),
        "new_name_dr": S.prefix_token_count(c("name")),
        "new_name_title": S.extract_title(c("name")),
        "new_family_size": S.group_size(c("sibsp"), c("parch")),
        "new_age_pclass": S.interaction(c("age"), c("pclass")),
        "new_isalone": S.alone_flag(c("sibsp"), c("parch")),
        "new_cat_age": S.age_band(c("age")),
        "new_cat_age_sex": S.age_sex_cross(c("age"), c("sex")),
    }


def age_feature_columns() -> dict[str, Column]:
    cols = derived_feature_columns()
    return {k: cols[k] for k in AGE_FEATURES}


def derive_passenger_features(df: DataFrame) -> DataFrame:
    """The raw table plus the ten features, computed from raw ages in one pass."""
    return df.withColumns(derived_feature_columns())


def refresh_age_features(df: DataFrame) -> DataFrame:
    """Recompute the age-dependent features from the current age column."""
    return df.withColumns(age_feature_columns())


class PassengerFeatures(StatelessTransformer):
    """Adds the ten derived passenger features."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return derive_passenger_features(dataset)


class AgeFeatures(StatelessTransformer):
    """Recomputes the age-dependent features after age imputation."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        present = [c for c in AGE_FEATURES if c in dataset.columns]
        cols = age_feature_columns()
        return dataset.withColumns({k: cols[k] for k in present})


class DeckFeature(StatelessTransformer):
    """Adds ``deck``: the capital letter that the cabin code starts with, or ``none``."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumn("deck", F.coalesce(F.upper(S.leading_code("cabin")), F.lit("none")))
