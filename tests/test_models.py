"""Model laws: tree shapes, importances, held-out accuracy, recipe integrity."""

from __future__ import annotations

import math
import os
import tempfile

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from tabprep.plans import manifest_jobs, model_jobs, modeling, recipes
from tabprep.sources.tables import applications, passengers

from conftest import data_root


@pytest.fixture(scope="module")
def folder():
    return os.path.join(data_root(), "sf0.01")


def _majority_share(df, label):
    counts = [r["count"] for r in df.groupBy(label).count().collect()]
    return max(counts) / sum(counts)


def test_forest_shapes_and_importances(spark, folder):
    shapes = model_jobs.fit_forest(spark, folder).collect()
    assert len(shapes) == 100
    assert all(r["depth"] <= 10 and r["n_nodes"] % 2 == 1 for r in shapes)
    imp = model_jobs.top_importances(spark, folder).orderBy("rank").collect()
    weights = [r["importance"] for r in imp]
    assert imp[0]["feature"] == "is_female"
    assert math.isclose(sum(weights), 1.0, abs_tol=1e-9)
    assert all(w >= 0 for w in weights) and weights == sorted(weights, reverse=True)


def test_predictions_beat_majority(spark, folder):
    pred = model_jobs.predict(spark, folder)
    acc = pred.agg(F.avg((F.col("prediction") == F.col("label")).cast("double"))).first()[0]
    assert acc >= _majority_share(pred, "label") + 0.05
    assert pred.count() == pred.select("passenger_id").distinct().count()


def test_assembled_features_keep_names(spark, folder):
    df = model_jobs.assemble_features(spark, folder)
    assert df.schema["features"].metadata["feature_names"] == list(model_jobs.SIX_FEATURES)
    assert all(len(r["features"]) == 6 for r in df.limit(50).collect())


def test_passenger_matrix_is_whole_and_integer(spark, folder):
    raw = passengers(spark, folder)
    matrix = model_jobs.passenger_feature_matrix(spark, folder)
    assert matrix.count() == raw.count()
    assert all(isinstance(f.dataType, LongType) for f in matrix.schema.fields)
    features = [c for c in matrix.columns if c not in ("passenger_id", "survived")]
    gaps = matrix.agg(*[F.count_if(F.col(f"`{c}`").isNull()).alias(c) for c in features]).first()
    assert all(v == 0 for v in gaps)


def test_recipe_saves_loads_and_applies_to_unseen_rows(spark, folder):
    df = passengers(spark, folder)
    labeled = df.where(F.col("survived").isNotNull())
    model = recipes.fit_recipe(labeled, recipes.PASSENGER_RECIPE)
    path = os.path.join(tempfile.mkdtemp(prefix="tabprep-model-"), "recipe")
    model.write().overwrite().save(path)
    loaded = PipelineModel.load(path)
    # Made-up passenger with a title, a port and a sex value never seen in fitting.
    odd = spark.createDataFrame(
        [(999999999, 7001, None, 2, "Nobody, Capt. Test", "unknown", None, 0, 0, "X1", None, None, "Z", None)],
        df.schema,
    )
    out = loaded.transform(odd).collect()
    assert len(out) == 1
    a = loaded.transform(labeled).orderBy("passenger_id").limit(200).collect()
    b = model.transform(labeled).orderBy("passenger_id").limit(200).collect()
    assert a == b


def test_application_model_and_stream_scoring_laws(spark, folder):
    from tabprep.functions.stats import hash_split_is_test
    from tabprep.plans import stream_jobs
    from tabprep.sources.tables import applications

    report = model_jobs.application_default_model(spark, folder).first()
    once = applications(spark, folder).where(F.col("target").isNotNull()).dropDuplicates(["application_id"])
    test = once.where(hash_split_is_test(F.col("application_id")))
    assert report["n_test"] == test.count() and report["n_train"] == once.count() - report["n_test"]
    assert report["accuracy"] >= _majority_share(test, "target") - 0.005
    assert report["area_under_roc"] >= 0.6
    scores = stream_jobs.application_stream_scoring(spark, folder)
    assert scores.count() == applications(spark, folder).select("application_id").distinct().count()
    means = {
        r["target"]: r["m"]
        for r in scores.join(once.select("application_id", "target"), "application_id")
        .groupBy("target")
        .agg(F.avg("probability").alias("m"))
        .collect()
    }
    assert means[1] > means[0]


def test_recipe_on_empty_and_all_missing_input(spark):
    from tabprep.sources.tables import PASSENGER_SCHEMA

    empty = spark.createDataFrame([], PASSENGER_SCHEMA)
    assert recipes.fit_recipe(empty, recipes.PASSENGER_RECIPE).transform(empty).count() == 0
    small = passengers(spark, os.path.join(data_root(), "sf0.001"))
    gaps = small.withColumn("age", F.lit(None).cast("double")).withColumn("embarked", F.lit(None).cast("string"))
    out = recipes.fit_recipe(gaps, recipes.PASSENGER_RECIPE).transform(gaps)
    assert out.count() == small.count()


def test_survival_model_and_scoring_laws(spark, folder):
    report = model_jobs.passenger_survival_model(spark, folder).first()
    rows = passengers(spark, folder).where(F.col("survived").isNotNull()).dropDuplicates(["passenger_id"])
    assert report["n_train"] + report["n_test"] == rows.count()
    survived = rows.agg(F.avg("survived")).first()[0]
    assert report["accuracy"] >= max(survived, 1 - survived) + 0.05
    top = model_jobs.passenger_top_importances(spark, folder).orderBy("rank").collect()
    assert len(top) == 10
    assert any(r["feature"].startswith("sex") for r in top[:3])
    scores = model_jobs.passenger_survival_scoring(spark, folder)
    sex = passengers(spark, folder).select("passenger_id", F.lower(F.trim("sex")).alias("s")).dropDuplicates(["passenger_id"])
    rates = {
        r["s"]: r["rate"]
        for r in scores.join(sex, "passenger_id")
        .groupBy("s")
        .agg(F.avg("prediction").alias("rate"))
        .collect()
    }
    assert rates["female"] - rates["male"] >= 0.3


def test_training_matrix_keeps_its_laws(spark, sf_small):
    matrix = model_jobs.passenger_training_matrix(spark, sf_small)
    names = matrix.schema["features"].metadata["feature_names"]
    rows = matrix.collect()
    assert any(n.startswith("deck_") for n in names) and any(n.startswith("fare_bin_") for n in names)
    assert not {"passenger_id", "survived"} & set(names)
    assert {len(r.features) for r in rows} == {len(names)}
    assert not np.isnan(np.array([r.features for r in rows], float)).any()
    assert {r.split for r in rows} == {"train", "test", "score"}
    assert all((r.label is None) == (r.split == "score") for r in rows)
    train = np.array([r.features for r in rows if r.split == "train"])
    for values in train.T:
        found, counts = np.unique(values, return_counts=True)
        assert len(found) != 2 or counts.min() >= 0.01 * len(train)
        assert len(found) < 10 or (abs(values.mean()) < 1e-6 and abs(values.std() - 1) < 1e-6)


def test_manifest_scores_depend_on_the_fields_alone(spark, sf_small):
    scores = model_jobs.manifest_survival_scoring(spark, sf_small)
    delivered = manifest_jobs.parse_latest_deliveries(spark, sf_small).drop("survived", "passenger_id")
    rows = scores.join(delivered, ["file_name", "line_no"]).collect()
    assert len(rows) == scores.count() == delivered.count()
    seen = {}
    for r in rows:
        fields = tuple(v for k, v in r.asDict().items() if k not in ("file_name", "line_no", "passenger_id", "survived", "probability", "prediction"))
        assert seen.setdefault(fields, r.probability) == r.probability
        assert 0 <= r.probability <= 1 and r.prediction == (r.probability > 0.5)
    labeled = [r for r in rows if r.survived is not None]
    share = np.mean([r.survived for r in labeled])
    assert np.mean([r.survived == r.prediction for r in labeled]) > max(share, 1 - share)


def test_backtest_learns_from_earlier_quarters_only(spark, folder):
    got = model_jobs.application_default_backtest(spark, folder).orderBy("quarter_start").collect()
    assert len(got) >= 2
    for r, later in zip(got, got[1:]):
        assert r.n_train + r.n_test == later.n_train
    for r in got:
        assert (r.quarter_start.month % 3, r.quarter_start.day) == (1, 1)
        if min(r.n_train, r.n_test) >= 1000:
            assert r.area_under_roc >= 0.6 and abs(r.mean_probability - r.default_rate) <= 0.05


def test_both_feature_sets_beat_the_majority(spark, folder):
    got = {r.feature_set: r for r in model_jobs.passenger_feature_gain(spark, folder).collect()}
    rows = model_jobs._split_rows(passengers(spark, folder), recipes.PASSENGER_MODEL_RECIPE)
    test = rows.where("is_test")
    assert set(got) == {"raw", "engineered"} and got["raw"].accuracy_gain == 0
    for r in got.values():
        assert (r.n_train, r.n_test) == (rows.where("not is_test").count(), test.count())
        assert r.accuracy >= _majority_share(test, "survived") + 0.05
        assert r.accuracy_gain == pytest.approx(r.accuracy - got["raw"].accuracy)


def test_forest_tasks_do_not_grow_with_the_table(spark, folder, monkeypatch):
    sizes = []
    head = modeling.forest_on_columns

    class Watched:
        def __init__(self, pipeline):
            self.pipeline = pipeline

        def fit(self, rows):
            counted = rows.groupBy(F.spark_partition_id()).count().collect()
            sizes.append([r["count"] for r in counted])
            return self.pipeline.fit(rows)

    monkeypatch.setattr(modeling, "ROWS_PER_TASK", 500, raising=False)
    monkeypatch.setattr(modeling, "forest_on_columns", lambda *a: Watched(head(*a)))
    spec = recipes.APPLICATION_RECIPE
    # One row per key; 4,000 rows would otherwise lie in as many partitions as there are cores.
    train = applications(spark, folder).where("target is not null").dropDuplicates([spec.key])
    n = train.count()
    model_jobs.fit_recipe_forest(train, spec)
    assert sum(sizes[0]) == n
    assert max(sizes[0]) <= 650


def test_late_fits_do_not_repeat_the_stages_before_them(spark, sf_small, monkeypatch):
    plans = []
    fit = recipes.ContinuousScaler._fit

    def watched(self, dataset):
        plans.append(dataset._jdf.queryExecution().withCachedData().toString())
        return fit(self, dataset)

    monkeypatch.setattr(recipes.ContinuousScaler, "_fit", watched)
    recipes.fit_recipe(passengers(spark, sf_small).where("survived is not null"), recipes.PASSENGER_MODEL_RECIPE)
    above_cache = plans[0].split("InMemoryRelation")[0]
    # The join of title medians and the one-hot columns were computed once and kept.
    assert "InMemoryRelation" in plans[0] and "Join" not in above_cache and "Rare" not in above_cache


def test_one_hot_levels_are_counted_as_any_other_column(spark):
    from tabprep.operators.encoding import one_hot_encode
    from tabprep.operators.profile import small_level_counts

    rows = spark.createDataFrame([("a",), ("b",), ("b",), (None,), ("c",)], "v string")
    dummies = one_hot_encode(rows, ["v"]).withColumn("v_z", F.lit(0).cast("long").alias("v_z", metadata={"zero_or_one": True}))
    plain = dummies.select(*[F.col(c).alias(c, metadata={}) for c in dummies.columns])
    assert small_level_counts(dummies, dummies.columns, 2) == small_level_counts(plain, plain.columns, 2)
    assert small_level_counts(dummies, ["v_b"], 2) == {"v_b": {"0": 3, "1": 2}}


def test_wide_jobs_keep_methods_small_and_restore_the_setting(spark, sf_small):
    from tabprep.session import wide_rows

    name = "spark.sql.codegen.hugeMethodLimit"
    before = spark.conf.get(name)
    seen = wide_rows(lambda session, folder: session.conf.get(name))(spark, sf_small)
    assert int(seen) <= 8000 and spark.conf.get(name) == before


def test_forest_rows_lie_beside_rows_alike(spark, monkeypatch):
    monkeypatch.setattr(modeling, "ROWS_PER_TASK", 500)
    rows = spark.range(4000).select("id", (F.hash("id") % 3).alias("a"), F.hash("id").alias("b"))
    dealt = modeling.spread(rows, "id", ["a", "b"])
    parts = dealt.withColumn("part", F.spark_partition_id()).collect()
    assert sorted(r.id for r in parts) == list(range(4000))
    for part in {r.part for r in parts}:
        values = [(r.a, r.b) for r in parts if r.part == part]
        assert len(values) <= 650 and values == sorted(values)


def test_rows_prepared_while_fitting_are_those_of_the_fitted_recipe(spark, sf_small):
    labeled = passengers(spark, sf_small).where("survived is not null")
    with recipes.recipe_fitted_on(labeled, recipes.PASSENGER_MODEL_RECIPE) as (model, rows):
        prepared = rows.collect()
    assert sorted(prepared) == sorted(model.transform(labeled).collect())


def test_a_backlog_is_scored_in_batches_of_bounded_size(spark, tmp_path, monkeypatch):
    from tabprep.plans import stream_jobs

    started = []

    def score(rows, model, output, checkpoint):
        scores = rows.select("application_id", F.lit(0.5).alias("probability"), F.lit(0).alias("prediction"))
        writer = scores.writeStream.format("parquet").option("path", output).option("checkpointLocation", checkpoint)
        started.append(writer.trigger(availableNow=True).start())
        started[-1].awaitTermination()

    spark.range(400).toDF("application_id").repartition(4).write.parquet(str(tmp_path / "loan_applications.parquet"))
    monkeypatch.setattr(stream_jobs, "SCORING_BATCH_BYTES", 1, raising=False)
    monkeypatch.setattr(stream_jobs.ingest, "start_scoring", score)
    monkeypatch.setattr(model_jobs, "application_model", lambda *a: None)
    assert stream_jobs.application_stream_scoring(spark, str(tmp_path)).count() == 400
    assert len([p for p in started[0].recentProgress if p["numInputRows"]]) == 4
