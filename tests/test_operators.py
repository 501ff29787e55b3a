"""Edge cases of the column functions and operators on small hand-built rows."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from tabprep.functions import scalars as S
from tabprep.functions.stats import hash_split_is_test, round_half_even
from tabprep.operators import encoding, missing, outliers, profile, scaling


def values(df, column):
    """One column's values in row order; an int picks the column by position."""
    if isinstance(column, int):
        return [r[column] for r in df.collect()]
    return [r[0] for r in df.select(column).collect()]


def test_fences_remove_and_cap(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (4.0,), (100.0,), (None,), (float("nan"),)], "x double")
    fence = outliers.fit_fences(df, ["x"])["x"]
    assert fence == (-1.0, 7.0)
    assert values(outliers.outlier_rows(df, "x"), "x") == [100.0]
    assert outliers.remove_outliers(df, "x").count() == 6
    capped = values(outliers.cap_outliers(df, ["x"]), "x")
    assert capped == [1.0, 2.0, 3.0, 4.0, 7.0, None, None]


def test_value_on_fence_is_not_outlier(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (4.0,), (7.0,)], "x double")
    row = outliers.has_outliers(df, ["x"]).first()
    assert (row["n_below"], row["n_above"], row["has_outliers"]) == (0, 0, False)


def test_constant_fences_flag_and_raise(spark):
    df = spark.createDataFrame([(0,), (10,), (10,), (10,), (10,)], "x long")
    assert outliers.has_outliers(df, ["x"]).first()["has_outliers"] is True
    assert values(outliers.cap_outliers(df, ["x"]), "x") == [10.0, 10.0, 10.0, 10.0, 10.0]


def test_roles_at_thresholds(spark):
    rows = [(i % 9, i % 10, f"s{i % 20}", f"t{i % 21}") for i in range(60)]
    df = spark.createDataFrame(rows, "a long, b long, c string, d string")
    roles = {r["column"]: r["role"] for r in profile.column_roles(df).collect()}
    assert roles == {"a": "categorical", "b": "numeric", "c": "categorical", "d": "high_cardinality"}


def test_category_summary_percent(spark):
    df = spark.createDataFrame([("a",), ("a",), ("b",), (None,)], "s string")
    got = {r["value"]: (r["n"], r["percent"]) for r in profile.category_summary(df, "s").collect()}
    assert got == {"a": (2, 50.0), "b": (1, 25.0)}


def test_histogram_edges(spark):
    df = spark.createDataFrame([(0.0,), (5.0,), (10.0,)], "x double")
    counts = {r["bin"]: r["n"] for r in profile.histogram(df, "x").collect()}
    assert len(counts) == 20
    assert [b for b, n in counts.items() if n] == [1, 11, 20]


def test_histogram_constant_column_widens(spark):
    df = spark.createDataFrame([(3.0,), (3.0,)], "x double")
    rows = profile.histogram(df, "x").collect()
    assert rows[0]["bin_lo"] == 2.5 and rows[-1]["bin_hi"] == 3.5
    assert sum(r["n"] for r in rows) == 2


def test_density_prebin_stays_close(spark):
    df = spark.createDataFrame([(float(i % 97) + i / 1000.0,) for i in range(2000)], "x double")
    exact = {r["point"]: r["density"] for r in profile.density_curve(df, "x").collect()}
    binned = {r["point"]: r["density"] for r in profile.density_curve(df, "x", prebin=2000).collect()}
    assert len(exact) == 200 and exact.keys() == binned.keys()
    assert max(abs(exact[k] - binned[k]) for k in exact) < 1e-3 * max(exact.values())


def test_reports_on_an_empty_table(spark):
    df = spark.createDataFrame([], "x double, s string, t long")
    prof = {r["column"]: (r["n_distinct"], r["n_miss"]) for r in profile.column_profile(df).collect()}
    assert prof == {"x": (0, 0), "s": (0, 0), "t": (0, 0)}
    summary = profile.numeric_summary(df, ["x"]).first()
    assert summary["count"] == 0 and summary["mean"] is None and summary["p50"] is None
    assert outliers.fit_fences(df, ["x"]) == {"x": (None, None)}
    assert outliers.has_outliers(df, ["x"]).first()["has_outliers"] is False
    assert profile.histogram(df, "x").count() == 0
    assert profile.density_curve(df, "x").count() == 0
    assert profile.category_summary(df, "s").count() == 0
    assert profile.missing_summary(df).count() == 0
    z = profile.proportion_ztest(df, "t", F.col("s") == "a", F.col("s") == "b").first()
    assert (z["x1"], z["n1"], z["x2"], z["n2"], z["z"], z["p_value"]) == (0, 0, 0, 0, None, None)


def test_ztest_known_value(spark):
    rows = [("g1", 1 if i < 30 else 0) for i in range(50)] + [("g2", 1 if i < 20 else 0) for i in range(50)]
    df = spark.createDataFrame(rows, "g string, t long")
    r = profile.proportion_ztest(df, "t", F.col("g") == "g1", F.col("g") == "g2").first()
    assert (r["x1"], r["n1"], r["x2"], r["n2"]) == (30, 50, 20, 50)
    assert math.isclose(r["z"], 2.0, rel_tol=1e-12)
    assert math.isclose(r["p_value"], 0.0455002638963584, rel_tol=1e-9)


def test_ztest_empty_group_gives_null(spark):
    df = spark.createDataFrame([("g1", 1), ("g1", 0)], "g string, t long")
    r = profile.proportion_ztest(df, "t", F.col("g") == "g1", F.col("g") == "g2").first()
    assert r["n2"] == 0 and r["z"] is None and r["p_value"] is None


def test_missing_summary_rounds_half_even(spark):
    eight = spark.createDataFrame([(None if i < 1 else 1.0,) for i in range(8)], "a double")
    forty = spark.createDataFrame([(None if i < 23 else 1.0,) for i in range(40)], "b double")
    assert profile.missing_summary(eight).first()["ratio"] == 0.12
    assert profile.missing_summary(forty).first()["ratio"] == 0.57
    one = spark.createDataFrame([(0.125,), (0.575,)], "x double")
    assert values(one.select(round_half_even("x")), 0) == [0.12, 0.57]


def test_missing_target_profile(spark):
    df = spark.createDataFrame([(None, 1), (None, None), (1.0, 0)], "x double, t long")
    got = {
        r["is_missing"]: (r["target_mean"], r["n_target"])
        for r in missing.missing_target_profile(df, ["x"], "t").collect()
    }
    assert got == {1: (1.0, 1), 0: (0.0, 1)}


def test_group_median_fill(spark):
    rows = [("a", 1.0), ("a", 2.0), ("a", None), ("b", None), (None, 5.0), (None, None)]
    df = spark.createDataFrame(rows, "g string, x double").withColumn("i", F.monotonically_increasing_id())
    filled = missing.impute_group_median(df, "x", "g").orderBy("i")
    assert values(filled, "x") == [1.0, 2.0, 1.5, None, 5.0, None]
    model = missing.GroupMedianImputer(valueCol="x", groupCol="g").fit(df)
    assert values(model.transform(df).orderBy("i"), "x") == [1.0, 2.0, 1.5, None, 5.0, None]


def test_mode_fill_ties_and_limits(spark):
    df = spark.createDataFrame([("b",), ("b",), ("a",), ("a",), (None,)], "s string")
    assert values(missing.impute_mode(df, ["s"]), "s")[-1] == "a"
    nine = spark.createDataFrame([(f"v{i}",) for i in range(9)] + [(None,)], "s string")
    ten = spark.createDataFrame([(f"v{i}",) for i in range(10)] + [(None,)], "s string")
    assert None not in values(missing.impute_mode(nine, ["s"]), "s")
    assert None in values(missing.impute_mode(ten, ["s"]), "s")
    empty = spark.createDataFrame([(None,), (None,)], "s string")
    assert values(missing.impute_mode(empty, ["s"]), "s") == [None, None]


def test_text_features(spark):
    # Made-up names for the test.
    df = spark.createDataFrame([("a  b ",), ("",), (None,)], "s string")
    assert values(df.select(S.word_count("s")), 0) == [4, 1, 1]
    df = spark.createDataFrame([("Dr. Dr.X dr. Drake",), ("Dr. Dr.\tDR.",), (None,)], "s string")
    assert values(df.select(S.prefix_token_count("s")), 0) == [2, 2, None]
    df = spark.createDataFrame([("Roe, Mrs. J. Ann",), ("Dr. Roe",), ("Roé, MR. X",)], "s string")
    assert values(df.select(S.extract_title("s")), 0) == ["Mrs", None, "MR"]
    df = spark.createDataFrame([("Roé ",)], "s string")
    assert values(df.select(S.char_count("s")), 0) == [4]


def test_bands_and_cross(spark):
    df = spark.createDataFrame(
        [(17.9, "male"), (18.0, "female"), (55.9, "Male"), (56.0, "female"), (None, "male"), (float("nan"), "male")],
        "age double, sex string",
    )
    assert values(df.select(S.age_band("age")), 0) == ["young", "mature", "mature", "senior", None, None]
    assert values(df.select(S.age_sex_cross("age", "sex")), 0) == [
        "youngmale", "maturefemale", None, "seniorfemale", None, None,
    ]


def test_leading_code(spark):
    df = spark.createDataFrame([("C85",), ("c12",), (" B5",), ("",), (None,), ("B57 B59",)], "s string")
    assert values(df.select(S.leading_code("s")), 0) == ["C", "c", None, None, None, "B"]


def test_label_encode_sorted_with_null_last(spark):
    df = spark.createDataFrame([("male",), ("female",), (None,)], "s string")
    assert values(encoding.label_encode(df, ["s"]), "s") == [1, 0, 2]


def test_rare_encode_threshold(spark):
    rows = [("a",)] * 196 + [("b",)] * 2 + [("c",), (None,)]
    df = spark.createDataFrame(rows, "s string")
    got = values(encoding.rare_encode(df, ["s"], threshold=0.01), "s")
    assert got.count("Rare") == 1 and got.count("b") == 2 and got.count(None) == 1


def test_one_hot_numeric_order_and_nulls(spark):
    df = spark.createDataFrame([(10,), (2,), (3,), (None,)], "x long")
    out = encoding.one_hot_encode(df, ["x"])
    assert out.columns == ["x_3", "x_10"]
    assert [tuple(r) for r in out.collect()] == [(0, 1), (0, 0), (1, 0), (0, 0)]


def test_near_constant(spark):
    hundred = spark.createDataFrame([(1 if i == 0 else 0,) for i in range(100)], "f long")
    hundred_one = spark.createDataFrame([(1 if i == 0 else 0,) for i in range(101)], "f long")
    assert encoding.near_constant_columns(hundred).count() == 0
    assert values(encoding.near_constant_columns(hundred_one), "column") == ["f"]


def test_truncate_scale_and_bins(spark):
    df = spark.createDataFrame([(2.9,), (-2.9,), (float("nan"),)], "x double")
    assert values(encoding.truncate_to_long(df), "x") == [2, -2, None]
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,)], "x double")
    scaled = values(scaling.standard_scale(df, ["x"]), "x")
    assert [round(v, 6) for v in scaled] == [-1.224745, 0.0, 1.224745]
    df = spark.createDataFrame([(float(v),) for v in range(1, 6)], "x double")
    assert values(scaling.quantile_bin(df, "x", 4), "x_bin") == [0, 0, 1, 2, 3]


def test_split_is_stable_and_partition_free(spark):
    df = spark.range(2000).withColumn("is_test", hash_split_is_test(F.col("id")))
    again = spark.range(2000).repartition(7).withColumn("is_test", hash_split_is_test(F.col("id")))
    a = {r["id"]: r["is_test"] for r in df.collect()}
    b = {r["id"]: r["is_test"] for r in again.collect()}
    assert a == b
    share = sum(a.values()) / len(a)
    assert 0.25 < share < 0.35


def test_capper_skips_categorical_numbers_and_round_trips(spark, tmp_path):
    rows = [(i % 4 + (40 if i == 0 else 0), float(i % 50) + (1000.0 if i == 1 else 0.0)) for i in range(200)]
    df = spark.createDataFrame(rows, "small long, wide double")
    model = outliers.OutlierCapper(minDistinct=10).fit(df)
    assert set(model.fences()) == {"wide"}
    assert model.fences()["wide"] == outliers.fit_fences(df, ["wide"])["wide"]
    path = str(tmp_path / "capper")
    model.write().overwrite().save(path)
    loaded = outliers.OutlierCapperModel.load(path)
    assert loaded.transform(df).collect() == model.transform(df).collect()
    assert max(values(model.transform(df), "wide")) == model.fences()["wide"][1]
    assert max(values(model.transform(df), "small")) == 40


def test_quantiles_equal_percentile(spark):
    import os

    from conftest import data_folder
    from tabprep.operators.quantiles import column_quantiles

    df = spark.read.parquet(os.path.join(data_folder("odd"), "loan_applications.parquet"))
    cols = ["income_total", "car_age", "children_count", "ext_score_1"]
    probs = [0.0, 0.01, 0.25, 0.5, 0.75, 0.99, 1.0]
    fractions = F.array(*[F.lit(p) for p in probs])
    expected = df.agg(*[F.percentile(profile.present_value(df, c).cast("double"), fractions).alias(c) for c in cols])
    got = {r["column"]: r["q"] for r in column_quantiles(df, cols, probs).collect()}
    assert got == expected.first().asDict()
    empty = spark.createDataFrame([(None,), (None,)], "x double")
    assert outliers.fit_fences(empty, ["x"]) == {"x": (None, None)}
    assert outliers.fit_fences(empty.limit(0), ["x"]) == {"x": (None, None)}
    p = spark.read.parquet(os.path.join(data_folder("odd"), "passenger_manifest.parquet"))
    fare = F.when(~F.isnan("fare"), F.col("fare"))
    expected = {r[0]: r[1:] for r in p.where("pclass IS NOT NULL").groupBy("pclass").agg(F.median(fare), F.count("*")).collect()}
    assert {r["__g"]: (r["median"], r["__rows"]) for r in missing.group_medians(p, "fare", "pclass").collect()} == expected


def test_quantiles_across_many_blocks(spark):
    from tabprep.operators.quantiles import group_quantiles

    # Many ties, a long tail and a gap. Without coalescing, the sort cuts each group into several blocks.
    xs = [float(i % 7) for i in range(3000)] + [float(i) ** 1.5 for i in range(2000)] + [None] * 50
    df = spark.createDataFrame([(g, x) for g in "ab" for x in xs] + [("c", None), (None, 1.0)], "g string, x double")
    probs = [0.0, 0.1, 0.25, 0.5, 0.75, 0.9, 0.999, 1.0]
    exact = df.where("g = 'a'").agg(F.percentile("x", F.array(*[F.lit(p) for p in probs]))).first()[0]
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")
    try:
        got = {r["g"]: (r["n_rows"], r["n"], r["q"]) for r in group_quantiles(df, "x", probs, "g").collect()}
    finally:
        spark.conf.set(setting, before)
    assert got == {"a": (5050, 5000, exact), "b": (5050, 5000, exact), "c": (1, 0, None)}


def test_small_level_counts(spark):
    rows = [(i % 3, float(i), None if i % 4 == 0 else f"s{i % 2}", float("nan") if i % 5 == 0 else 1.5) for i in range(200)]
    df = spark.createDataFrame(rows, "a long, b double, c string, d double")
    got = profile.small_level_counts(df, ["a", "b", "c", "d"], 10)
    assert got["a"] == {"0": 67, "1": 67, "2": 66}
    assert got["b"] is None
    assert got["c"] == {None: 50, "s0": 50, "s1": 100}
    assert got["d"] == {None: 40, "1.5": 160}
    assert profile.bounded_distinct_counts(df, ["a", "b", "c"], 10) == {"a": 3, "b": None, "c": 2}


def test_salted_join_equals_plain_join_with_a_hot_key(spark):
    from tabprep.operators.joins import salted_join

    # One key holds a third of the rows; another key has no statistics; one row has no key.
    keys = ["hot" if i % 3 == 0 else f"k{i % 50}" for i in range(3000)] + [None, "lonely"]
    rows = spark.createDataFrame([(i, k) for i, k in enumerate(keys)], "id long, k string")
    stats = rows.where(F.col("k").isNotNull() & (F.col("k") != "lonely")).groupBy("k").agg(
        F.count(F.lit(1)).alias("n")
    )
    got = salted_join(rows, stats, "k", "n", rows.count(), salt_by=["id"], hot_share=0.1, salt_buckets=8)
    plain = rows.join(stats, "k", "left")
    assert sorted(map(tuple, got.select("id", "k", "n").collect()), key=lambda r: r[0]) == sorted(
        map(tuple, plain.select("id", "k", "n").collect()), key=lambda r: r[0]
    )
    # A map column cannot be hashed; the default salt leaves it out.
    with_map = rows.withColumn("m", F.create_map(F.lit("a"), F.col("id")))
    assert salted_join(with_map, stats, "k", "n", hot_share=0.1).count() == rows.count()


@pytest.mark.parametrize("parts", [1, 5])
def test_reports_survive_repartitioning(spark, parts):
    rows = [(i % 7, float(i % 13), f"v{i % 4}") for i in range(300)]
    df = spark.createDataFrame(rows, "a long, b double, c string").repartition(parts)
    fences = outliers.outlier_fences(df, ["a", "b"]).orderBy("column").collect()
    assert [r["column"] for r in fences] == ["a", "b"]
    assert outliers.fit_fences(df, ["b"])["b"] == (-6.0, 18.0)
