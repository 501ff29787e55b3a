"""Model jobs: feature matrices, survival and default forests, scoring.

Two model families:

* a small forest over six raw passenger columns (sex, class, age, siblings,
  parents, fare), used by the step-by-step jobs (assemble, fit, predict,
  importances);
* forests over the full feature recipe (``tabprep.plans.recipes``) for
  passengers and for credit applications, with preparation fitted on
  training rows only and saved with the forest for later scoring.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import Imputer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from tabprep.operators.encoding import LabelEncoder
from tabprep.operators.numbering import equal_groups, numbered
from tabprep.plans import modeling, recipes
from tabprep.plans.manifest_jobs import manifest_csv_ingest
from tabprep.plans.recipes import APPLICATION_RECIPE, PASSENGER_RECIPE, RecipeSpec
from tabprep.session import output_folder, reliable_checkpoint, wide_rows
from tabprep.sources.csv_text import PASSENGER_CSV_FIELDS
from tabprep.sources.sinks import write_table
from tabprep.sources.tables import (
    APPLICATION_KEY,
    APPLICATION_TARGET,
    PASSENGER_KEY,
    PASSENGER_TARGET,
    applications,
    passengers,
    table_path,
)

# Columns of the six-feature passenger vector, in order.
SIX_FEATURES = ("is_female", "pclass", "age", "sibsp", "parch", "fare")
# Stand-in for a missing age or fare inside the forest's input vector.
MISSING_SENTINEL = -999.0


def _is_female() -> F.Column:
    return F.coalesce(F.lower(F.trim(F.col("sex"))).isin("female", "f"), F.lit(False))


def _nan_if_missing(c: str) -> F.Column:
    return F.coalesce(F.col(c).cast("double"), F.lit(float("nan")))


def assemble_features(spark: SparkSession, folder: str) -> DataFrame:
    """Key, label and an ordered six-value feature array per labeled passenger.

    A missing age or fare is NaN in the array. The feature names travel in
    the ``features`` column's metadata under ``feature_names``.
    """
    df = passengers(spark, folder).where(F.col(PASSENGER_TARGET).isNotNull())
    features = F.array(
        _is_female().cast("double"),
        F.col("pclass").cast("double"),
        _nan_if_missing("age"),
        F.col("sibsp").cast("double"),
        F.col("parch").cast("double"),
        _nan_if_missing("fare"),
    )
    return df.select(
        PASSENGER_KEY,
        F.col(PASSENGER_TARGET).cast("double").alias("label"),
        features.alias("features", metadata={"feature_names": list(SIX_FEATURES)}),
    )


ASSEMBLE_FEATURES_SQL = """
SELECT passenger_id, CAST(survived AS DOUBLE) AS label,
       [CASE WHEN lower(trim(sex)) IN ('female', 'f') THEN 1.0 ELSE 0.0 END,
        CAST(pclass AS DOUBLE), coalesce(age, 'NaN'::DOUBLE), CAST(sibsp AS DOUBLE),
        CAST(parch AS DOUBLE), coalesce(fare, 'NaN'::DOUBLE)] AS features
FROM passenger_manifest WHERE survived IS NOT NULL
"""


def _forest_input(assembled: DataFrame) -> DataFrame:
    """One row per passenger with a vector whose NaN entries are the sentinel."""
    filled = F.transform("features", lambda x: F.when(F.isnan(x), F.lit(MISSING_SENTINEL)).otherwise(x))
    return assembled.dropDuplicates([PASSENGER_KEY]).select(
        PASSENGER_KEY, "label", array_to_vector(filled).alias("features")
    )


def _six_feature_split(spark: SparkSession, folder: str) -> DataFrame:
    return modeling.with_split(_forest_input(assemble_features(spark, folder)), PASSENGER_KEY)


def six_feature_forest(spark: SparkSession, folder: str) -> PipelineModel:
    """The six-feature forest fitted on training passengers (saved and reused)."""

    def fit() -> PipelineModel:
        train = _six_feature_split(spark, folder).where(~F.col("is_test")).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            rows = modeling.spread(train, PASSENGER_KEY, [vector_to_array("features")])
            return Pipeline(stages=[modeling.forest("label")]).fit(rows)
        finally:
            train.unpersist()

    return modeling.fit_or_load(spark, modeling.model_path(spark, "six-feature-forest", table_path(folder, "passenger_manifest")), fit)


def fit_forest(spark: SparkSession, folder: str) -> DataFrame:
    """Size and depth of each of the 100 trees of the six-feature forest."""
    model = modeling.find_forest(six_feature_forest(spark, folder))
    return modeling.tree_shapes(model, spark)


def predict(spark: SparkSession, folder: str) -> DataFrame:
    """Survival predictions of the six-feature forest for the test passengers."""
    model = six_feature_forest(spark, folder)
    test = _six_feature_split(spark, folder).where(F.col("is_test"))
    scored = modeling.with_probability(model.transform(test))
    return scored.select(
        PASSENGER_KEY,
        "label",
        F.col("p1").alias("probability"),
        F.when(F.col("p1") > 0.5, F.lit(1.0)).otherwise(F.lit(0.0)).alias("prediction"),
    )


def top_importances(spark: SparkSession, folder: str) -> DataFrame:
    """The six features ranked by the forest's impurity importance."""
    model = modeling.find_forest(six_feature_forest(spark, folder))
    return modeling.top_importances(model, list(SIX_FEATURES), spark, 10)


# ---------------------------------------------------------------------------
# Feature matrices


@wide_rows
def passenger_feature_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """The passenger table as an all-integer feature matrix (recipe fitted on all rows)."""
    df = passengers(spark, folder)
    return recipes.fit_recipe(df, PASSENGER_RECIPE).transform(df)


@wide_rows
def application_feature_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """The application table as an all-integer feature matrix (recipe fitted on all rows)."""
    df = applications(spark, folder)
    return recipes.fit_recipe(df, APPLICATION_RECIPE).transform(df)


@wide_rows
def feature_matrix_fit_apply(spark: SparkSession, folder: str) -> DataFrame:
    """The recipe fitted on labeled passengers and applied unchanged to unlabeled ones."""
    df = passengers(spark, folder)
    labeled = df.where(F.col(PASSENGER_TARGET).isNotNull())
    unlabeled = df.where(F.col(PASSENGER_TARGET).isNull())
    model = modeling.fit_or_load(
        spark,
        modeling.model_path(
            spark, "passenger-recipe-labeled", table_path(folder, "passenger_manifest"), PASSENGER_RECIPE
        ),
        lambda: recipes.fit_recipe(labeled, PASSENGER_RECIPE),
    )
    return model.transform(unlabeled)


def training_matrix(prepared: DataFrame, spec: RecipeSpec) -> DataFrame:
    """Key, split, label and the ordered features of prepared rows.

    The features' names travel with the ``features`` column, also through Parquet
    files, as its metadata ``feature_names``.
    """
    names = recipes.feature_names(prepared, spec)
    features = F.array(*[F.col(f"`{c}`").cast("double") for c in names])
    split = F.when(F.col(spec.target).isNull(), "score").otherwise(F.when(F.col("is_test"), "test").otherwise("train"))
    return modeling.with_split(prepared, spec.key).select(
        spec.key,
        split.alias("split"),
        F.col(spec.target).alias("label"),
        features.alias("features", metadata={"feature_names": names}),
    )


@wide_rows
def passenger_training_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """A model-ready matrix of all passengers, prepared by what the training passengers teach.

    Deck and fare group are among the features, near-constant columns are dropped and
    continuous ones scaled. The fitted preparation is saved for new passengers.
    """
    spec = recipes.PASSENGER_MODEL_RECIPE
    rows = reliable_checkpoint(passengers(spark, folder).dropDuplicates([spec.key]))

    def fit() -> PipelineModel:
        labeled = modeling.with_split(rows.where(F.col(spec.target).isNotNull()), spec.key)
        return recipes.fit_recipe(labeled.where(~F.col("is_test")).drop("is_test"), spec)

    path = modeling.model_path(spark, "passenger-matrix", table_path(folder, spec.table), spec)
    prepared = modeling.fit_or_load(spark, path, fit).transform(rows)
    out = output_folder(spark, "passenger_training_matrix", folder)
    write_table(training_matrix(prepared, spec), out)
    return spark.read.parquet(out)


# ---------------------------------------------------------------------------
# Recipe plus forest


def _labeled_once(df: DataFrame, spec: RecipeSpec) -> DataFrame:
    """Labeled rows, exact repeats kept once (one row per key)."""
    return df.where(F.col(spec.target).isNotNull()).dropDuplicates([spec.key])


def fit_recipe_forest(train: DataFrame, spec: RecipeSpec) -> PipelineModel:
    """Preparation and forest fitted on ``train``, as one pipeline model.

    The final truncation to whole numbers is left out: it would flatten
    measures such as scores in [0, 1] that the trees can split on.
    """
    with recipes.recipe_fitted_on(train, replace(spec, truncate=False)) as (prep, matrix):
        names = recipes.feature_names(matrix, spec)
        # One-hot columns come last and part the rows best.
        rows = modeling.spread(matrix, spec.key, names[::-1]).persist(StorageLevel.MEMORY_AND_DISK)
        # Read here, so that the forest has the memory of what the preparation kept.
        rows.count()
    try:
        head = modeling.forest_on_columns(names, spec.target).fit(rows)
    finally:
        rows.unpersist()
    return PipelineModel(stages=[prep, head])


def _split_rows(df: DataFrame, spec: RecipeSpec) -> DataFrame:
    # Every fit step reads these rows; cut the de-duplication shuffle from
    # their lineage once (a reliable checkpoint survives losing executors).
    return reliable_checkpoint(modeling.with_split(_labeled_once(df, spec), spec.key))


def _trained_model(
    spark: SparkSession, folder: str, split_rows: Callable[[], DataFrame], spec: RecipeSpec, name: str
) -> PipelineModel:
    """The saved model for ``name`` over ``folder``; only if absent are the rows split and it is fitted."""

    def fit() -> PipelineModel:
        return fit_recipe_forest(split_rows().where(~F.col("is_test")).drop("is_test"), spec)

    path = modeling.model_path(spark, name, table_path(folder, spec.table), spec)
    return modeling.fit_or_load(spark, path, fit)


def _model_report(spark: SparkSession, folder: str, df: DataFrame, spec: RecipeSpec, name: str, with_auc: bool):
    rows = _split_rows(df, spec)
    model = _trained_model(spark, folder, lambda: rows, spec, name)
    scored = model.transform(rows.where(F.col("is_test")).drop("is_test"))
    stats = scored.agg(
        F.count(F.lit(1)).alias("n_test"),
        F.avg((F.col("prediction") == F.col(spec.target).cast("double")).cast("double")).alias("accuracy"),
    ).first()
    n_train = rows.where(~F.col("is_test")).count()
    values = [n_train, stats["n_test"], stats["accuracy"]]
    schema = "n_train bigint, n_test bigint, accuracy double"
    if with_auc:
        values.append(modeling.area_under_roc(scored, spec.target))
        schema += ", area_under_roc double"
    return spark.createDataFrame([tuple(values)], schema), model


@wide_rows
def passenger_survival_model(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out accuracy of recipe plus forest, fitted on the training passengers."""
    report, _ = _model_report(spark, folder, passengers(spark, folder), PASSENGER_RECIPE, "passenger-survival", False)
    return report


@wide_rows
def passenger_top_importances(spark: SparkSession, folder: str) -> DataFrame:
    """The ten prepared passenger features the survival forest relies on most."""
    model = _trained_model(
        spark,
        folder,
        lambda: _split_rows(passengers(spark, folder), PASSENGER_RECIPE),
        PASSENGER_RECIPE,
        "passenger-survival",
    )
    forest_model = modeling.find_forest(model)
    names = modeling.find_assembler_inputs(model)
    return modeling.top_importances(forest_model, names, spark, 10)


@wide_rows
def application_default_model(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out accuracy and ROC area of recipe plus forest for loan default."""
    report, _ = _model_report(
        spark, folder, applications(spark, folder), APPLICATION_RECIPE, "application-default", True
    )
    return report


@wide_rows
def passenger_survival_scoring(spark: SparkSession, folder: str) -> DataFrame:
    """Survival probability and prediction for every unlabeled passenger.

    Preparation and forest are fitted on all labeled passengers, saved, and
    reused by later runs over the same input.
    """
    df = passengers(spark, folder)
    spec = PASSENGER_RECIPE
    model = modeling.fit_or_load(
        spark,
        modeling.model_path(spark, "passenger-scoring", table_path(folder, spec.table), spec),
        lambda: fit_recipe_forest(reliable_checkpoint(_labeled_once(df, spec)), spec),
    )
    unlabeled = df.where(F.col(spec.target).isNull()).dropDuplicates([spec.key])
    scored = modeling.with_probability(model.transform(unlabeled)).select(
        spec.key,
        F.col("p1").alias("probability"),
        (F.col("p1") > 0.5).cast("long").alias("prediction"),
    )
    out = output_folder(spark, "passenger_survival_scores", folder)
    write_table(scored, out)
    return spark.read.parquet(out)


@wide_rows
def manifest_survival_scoring(spark: SparkSession, folder: str) -> DataFrame:
    """Survival predictions for every passenger of the delivered manifests.

    The forest is fitted on the register's labeled passengers, by the fields that
    manifests carry too, and saved: later deliveries are scored without a new fit.
    Malformed lines stay in the ingest store's quarantine with their reason.
    """
    delivered = manifest_csv_ingest(spark, folder)
    fields = [f.column for f in PASSENGER_CSV_FIELDS]
    spec = replace(recipes.PASSENGER_MODEL_RECIPE, identifiers=())
    model = modeling.fit_or_load(
        spark,
        modeling.model_path(spark, "manifest-scoring", table_path(folder, spec.table), spec),
        lambda: fit_recipe_forest(reliable_checkpoint(_labeled_once(passengers(spark, folder).select(fields), spec)), spec),
    )
    scored = modeling.with_probability(model.transform(delivered)).select(
        "file_name",
        "line_no",
        spec.key,
        spec.target,
        F.col("p1").alias("probability"),
        (F.col("p1") > 0.5).cast("long").alias("prediction"),
    )
    out = output_folder(spark, "manifest_survival_scores", folder)
    write_table(scored, out)
    return spark.read.parquet(out)


def application_model(spark: SparkSession, folder: str) -> PipelineModel:
    """Preparation and forest of the default model, fitted on its training rows."""
    return _trained_model(
        spark,
        folder,
        lambda: _split_rows(applications(spark, folder), APPLICATION_RECIPE),
        APPLICATION_RECIPE,
        "application-default",
    )


def risk_gains(scored: DataFrame, key: str, target: str, probability: str, groups: int = 10) -> DataFrame:
    """The defaults caught in each of ``groups`` equal groups of rows, riskiest first.

    Rows are ranked by falling probability, ties by rising key, with a distributed sort.
    """
    ranked = numbered(scored.select(key, target, probability), [F.desc(probability), key], number="place")
    total = scored.count()
    per_group = ranked.groupBy(equal_groups(F.col("place"), F.lit(total), groups).alias("risk_group")).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col(target) == 1).alias("n_default"),
        F.min(probability).alias("min_probability"),
        F.max(probability).alias("max_probability"),
    )
    # At most one row per group is left here.
    so_far = Window.partitionBy(F.lit(0)).orderBy("risk_group").rowsBetween(Window.unboundedPreceding, 0)
    every = Window.partitionBy(F.lit(0))
    share = F.try_divide(F.sum("n_default").over(so_far), F.sum("n_default").over(every))
    return per_group.select(
        "risk_group",
        "n",
        "n_default",
        (F.col("n_default") / F.col("n")).alias("default_rate"),
        share.alias("cumulative_share"),
        "min_probability",
        "max_probability",
    )


@wide_rows
def application_default_gains(spark: SparkSession, folder: str) -> DataFrame:
    """How many of the held-out defaults each tenth of applications holds, ranked by predicted risk."""
    rows = _split_rows(applications(spark, folder), APPLICATION_RECIPE)
    model = _trained_model(spark, folder, lambda: rows, APPLICATION_RECIPE, "application-default")
    scored = modeling.with_probability(model.transform(rows.where(F.col("is_test")).drop("is_test")))
    # Written once: both the row count and the ranking read the scores.
    scores = reliable_checkpoint(scored.select(APPLICATION_KEY, APPLICATION_TARGET, F.col("p1").alias("probability")))
    return risk_gains(scores, APPLICATION_KEY, APPLICATION_TARGET, "probability")


def score_applications(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """(application_id, probability, prediction) for each row."""
    scored = modeling.with_probability(model.transform(rows))
    return scored.select(
        APPLICATION_KEY,
        F.col("p1").alias("probability"),
        (F.col("p1") > 0.5).cast("long").alias("prediction"),
    )


def tested_on(model: PipelineModel, rows: DataFrame, target: str) -> dict[str, float | int | None]:
    """How a model does on rows that it has not seen: ``n_test``, ``accuracy``, ``target_rate``,
    ``mean_probability`` and ``area_under_roc``, which is None unless both classes occur."""
    # Written once: two reports read the scores.
    scored = reliable_checkpoint(
        modeling.with_probability(model.transform(rows)).select(target, "prediction", "rawPrediction", "p1")
    )
    report = scored.agg(
        F.count(F.lit(1)).alias("n_test"),
        F.avg((F.col("prediction") == F.col(target)).cast("double")).alias("accuracy"),
        F.avg(target).alias("target_rate"),
        F.avg("p1").alias("mean_probability"),
    ).first().asDict()
    both = report["n_test"] and 0 < report["target_rate"] < 1
    return report | {"area_under_roc": modeling.area_under_roc(scored, target) if both else None}


@wide_rows
def application_default_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """The default model refitted before every calendar quarter and tested on the applications in it.

    Preparation and forest learn from earlier applications only, as they would in use.
    """
    spec = APPLICATION_RECIPE
    quarter = F.date_trunc("quarter", "applied_at").cast("date")
    rows = reliable_checkpoint(_labeled_once(applications(spark, folder), spec).withColumn("__quarter", quarter))
    sizes = {r["__quarter"]: r["count"] for r in rows.groupBy("__quarter").count().collect()}
    reports, n_train = [], 0
    for earlier, start in zip(sorted(sizes), sorted(sizes)[1:]):
        n_train += sizes[earlier]
        model = fit_recipe_forest(rows.where(F.col("__quarter") < F.lit(start)).drop("__quarter"), spec)
        r = tested_on(model, rows.where(F.col("__quarter") == F.lit(start)).drop("__quarter"), spec.target)
        reports.append((start, n_train, r["n_test"], r["target_rate"], r["mean_probability"], r["area_under_roc"]))
    return spark.createDataFrame(
        reports,
        "quarter_start date, n_train long, n_test long, default_rate double, mean_probability double, area_under_roc double",
    )


RAW_NUMBERS = ["pclass", "age", "sibsp", "parch", "fare"]
RAW_TEXT = ["sex", "embarked"]


def fit_raw_forest(train: DataFrame, key: str, target: str) -> PipelineModel:
    """A forest on the passenger columns as recorded, with gaps filled by medians and text as codes."""
    columns = [*RAW_NUMBERS, *RAW_TEXT]
    filled = [f"{c}_filled" for c in columns]
    imputer = Imputer(strategy="median", inputCols=columns, outputCols=filled)
    prep = Pipeline(stages=[LabelEncoder(columns=RAW_TEXT), imputer]).fit(train)
    rows = modeling.spread(prep.transform(train), key, filled).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        head = modeling.forest_on_columns(filled, target).fit(rows)
    finally:
        rows.unpersist()
    return PipelineModel(stages=[prep, head])


@wide_rows
def passenger_feature_gain(spark: SparkSession, folder: str) -> DataFrame:
    """What the engineered passenger features add to a forest's held-out accuracy."""
    spec = recipes.PASSENGER_MODEL_RECIPE
    rows = _split_rows(passengers(spark, folder), spec)
    train, test = (rows.where(part).drop("is_test") for part in (~F.col("is_test"), F.col("is_test")))
    n_train = train.count()
    reports = {
        "raw": tested_on(fit_raw_forest(train, spec.key, spec.target), test, spec.target),
        "engineered": tested_on(fit_recipe_forest(train, spec), test, spec.target),
    }
    raw = reports["raw"]["accuracy"]
    return spark.createDataFrame(
        [
            (name, n_train, r["n_test"], r["accuracy"], r["area_under_roc"], None if raw is None else r["accuracy"] - raw)
            for name, r in reports.items()
        ],
        "feature_set string, n_train long, n_test long, accuracy double, area_under_roc double, accuracy_gain double",
    )
