"""Laws of the operators on generated inputs (hypothesis), checked on Spark."""

from __future__ import annotations

import math

from hypothesis import HealthCheck, given, settings, strategies as st
from pyspark.sql import functions as F

from tabprep.functions.stats import hash_split_is_test
from tabprep.operators import missing, outliers

VALUES = st.lists(
    st.one_of(st.none(), st.just(float("nan")), st.floats(min_value=-1e6, max_value=1e6, allow_nan=False)),
    min_size=1,
    max_size=40,
)
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _frame(spark, xs):
    return spark.createDataFrame([(i, x) for i, x in enumerate(xs)], "i long, x double")


@SETTINGS
@given(xs=VALUES)
def test_outlier_rows_and_removal_partition_the_input(spark, xs):
    df = _frame(spark, xs)
    fence = outliers.fit_fences(df, ["x"])["x"]
    out = {r["i"] for r in outliers.outlier_rows(df, "x", fence).collect()}
    kept = {r["i"] for r in outliers.remove_outliers(df, "x", fence).collect()}
    assert out.isdisjoint(kept) and out | kept == set(range(len(xs)))


@SETTINGS
@given(xs=VALUES)
def test_capped_values_lie_within_the_fences(spark, xs):
    df = _frame(spark, xs)
    low, up = outliers.fit_fences(df, ["x"])["x"]
    rows = outliers.cap_outliers(df, ["x"], {"x": (low, up)}).orderBy("i").collect()
    for x, r in zip(xs, rows):
        if x is None or math.isnan(x):
            assert r["x"] is None
        else:
            assert low <= r["x"] <= up
            if low <= x <= up:
                assert r["x"] == x


@SETTINGS
@given(
    rows=st.lists(
        st.tuples(st.sampled_from(["a", "b", None]), st.one_of(st.none(), st.floats(0, 100, allow_nan=False))),
        min_size=1,
        max_size=30,
    )
)
def test_group_fill_leaves_present_values(spark, rows):
    df = spark.createDataFrame([(i, g, x) for i, (g, x) in enumerate(rows)], "i long, g string, x double")
    filled = missing.impute_group_median(df, "x", "g").orderBy("i").collect()
    for (g, x), r in zip(rows, filled):
        if x is not None:
            assert r["x"] == x
        elif g is None:
            assert r["x"] is None


@SETTINGS
@given(keys=st.lists(st.integers(min_value=-(10**12), max_value=10**12), min_size=1, max_size=50))
def test_split_is_a_function_of_the_key(spark, keys):
    df = spark.createDataFrame([(k,) for k in keys], "k long").withColumn("t", hash_split_is_test(F.col("k")))
    seen = {}
    for r in df.collect():
        assert seen.setdefault(r["k"], r["t"]) == r["t"]
