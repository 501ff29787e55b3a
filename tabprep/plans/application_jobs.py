"""Jobs over the credit application table: profiles, outliers, encodings.

Each job takes ``(spark, folder)`` and reads ``loan_applications``. The
``*_SQL`` constants state the same results in SQL over a table of that name;
reports over every column are written out from ``APPLICATION_COLUMNS``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tabprep.functions.stats import hash_fold
from tabprep.operators import drift, encoding, missing, outliers, profile, scaling
from tabprep.operators.rank_correlation import rank_correlation
from tabprep.operators.target_encoding import level_targets, with_target_rates
from tabprep.session import fresh_work_folder, reliable_checkpoint
from tabprep.sources.tables import (
    APPLICATION_KEY,
    APPLICATION_MONEY_COLUMNS,
    APPLICATION_TARGET,
    applications,
    passengers,
)

KEY = APPLICATION_KEY
TARGET = APPLICATION_TARGET

# The application table's columns and Spark types, in schema order.
APPLICATION_COLUMNS = (
    ("application_id", "bigint"),
    ("applied_at", "timestamp_ntz"),
    ("received_at", "timestamp_ntz"),
    ("target", "bigint"),
    ("contract_type", "string"),
    ("gender", "string"),
    ("owns_car", "string"),
    ("owns_realty", "string"),
    ("children_count", "bigint"),
    ("income_total", "double"),
    ("credit_amount", "double"),
    ("annuity_amount", "double"),
    ("goods_price", "double"),
    ("companion_type", "string"),
    ("income_type", "string"),
    ("education_level", "string"),
    ("family_status", "string"),
    ("housing_type", "string"),
    ("region_population", "double"),
    ("days_birth", "bigint"),
    ("days_employed", "bigint"),
    ("days_registration", "double"),
    ("car_age", "double"),
    ("occupation", "string"),
    ("family_members", "double"),
    ("region_rating", "bigint"),
    ("weekday_applied", "string"),
    ("hour_applied", "bigint"),
    ("employer_type", "string"),
    ("ext_score_1", "double"),
    ("ext_score_2", "double"),
    ("ext_score_3", "double"),
    ("doc_flag_2", "bigint"),
    ("doc_flag_3", "bigint"),
    ("doc_flag_5", "bigint"),
    ("doc_flag_6", "bigint"),
    ("doc_flag_8", "bigint"),
    ("doc_flag_11", "bigint"),
)
_TYPES = dict(APPLICATION_COLUMNS)
_NUMERIC = [c for c, t in APPLICATION_COLUMNS if t in ("bigint", "double")]
_TEXT = [c for c, t in APPLICATION_COLUMNS if t == "string"]


def _a(spark: SparkSession, folder: str) -> DataFrame:
    return applications(spark, folder)


def _v(c: str) -> str:
    """SQL for a column's present value: NaN as null for doubles."""
    return f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END" if _TYPES.get(c) == "double" else c


def _union(parts) -> str:
    return "\nUNION ALL\n".join(parts)


# ---------------------------------------------------------------------------
# Casts and scaling


def truncate_to_int(spark: SparkSession, folder: str) -> DataFrame:
    """Money columns as whole numbers, truncated toward zero."""
    df = _a(spark, folder).select(KEY, *APPLICATION_MONEY_COLUMNS)
    return encoding.truncate_to_long(df, APPLICATION_MONEY_COLUMNS)


TRUNCATE_TO_INT_SQL = (
    "SELECT application_id, "
    + ", ".join(f"CAST(trunc({_v(c)}) AS BIGINT) AS {c}" for c in APPLICATION_MONEY_COLUMNS)
    + " FROM loan_applications"
)

SCALED_COLUMNS = ("income_total", "credit_amount", "annuity_amount")


def standard_scale(spark: SparkSession, folder: str) -> DataFrame:
    """Money columns centred and scaled by the population standard deviation."""
    df = _a(spark, folder).select(KEY, *SCALED_COLUMNS)
    return scaling.standard_scale(df, SCALED_COLUMNS)


STANDARD_SCALE_SQL = (
    "WITH m AS (SELECT "
    + ", ".join(f"avg({_v(c)}) AS m_{c}, stddev_pop({_v(c)}) AS s_{c}" for c in SCALED_COLUMNS)
    + " FROM loan_applications)\nSELECT application_id, "
    + ", ".join(
        f"CASE WHEN {_v(c)} IS NULL THEN NULL WHEN s_{c} = 0 THEN 0.0 ELSE ({_v(c)} - m_{c}) / s_{c} END AS {c}"
        for c in SCALED_COLUMNS
    )
    + " FROM loan_applications, m"
)


# ---------------------------------------------------------------------------
# Column selection


def binary_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Non-numeric columns with exactly two distinct values."""
    return encoding.binary_columns(_a(spark, folder))


BINARY_COLUMNS_SQL = (
    "WITH d AS (SELECT "
    + ", ".join(f"count(DISTINCT {c}) AS {c}" for c, t in APPLICATION_COLUMNS if t not in ("bigint", "double"))
    + " FROM loan_applications)\n"
    + _union(
        f"SELECT '{c}' AS \"column\" FROM d WHERE d.{c} = 2"
        for c, t in APPLICATION_COLUMNS
        if t not in ("bigint", "double")
    )
)


def one_hot_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Columns with 3 to 10 distinct values, key and target left out."""
    return encoding.one_hot_candidates(_a(spark, folder), exclude=[KEY, TARGET])


_CANDIDATES = [c for c, _ in APPLICATION_COLUMNS if c not in (KEY, TARGET)]

ONE_HOT_CANDIDATES_SQL = (
    "WITH d AS (SELECT "
    + ", ".join(f"CAST(count(DISTINCT {_v(c)}) AS BIGINT) AS {c}" for c in _CANDIDATES)
    + " FROM loan_applications)\n"
    + _union(
        f"SELECT '{c}' AS \"column\", d.{c} AS n_distinct FROM d WHERE d.{c} BETWEEN 3 AND 10" for c in _CANDIDATES
    )
)


def near_constant_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Two-valued columns whose rarer value covers under 1% of rows."""
    return encoding.near_constant_columns(_a(spark, folder), 0.01)


_ALL = [c for c, _ in APPLICATION_COLUMNS]

NEAR_CONSTANT_COLUMNS_SQL = (
    "WITH n AS (SELECT count(*) AS total FROM loan_applications),\n"
    + ",\n".join(
        f"l_{c} AS (SELECT '{c}' AS \"column\", count(*) AS k, min(n) AS minority FROM "
        f"(SELECT {_v(c)} AS v, count(*) AS n FROM loan_applications WHERE {_v(c)} IS NOT NULL GROUP BY 1))"
        for c in _ALL
    )
    + "\nSELECT \"column\", CAST(minority AS DOUBLE) / (SELECT total FROM n) AS minority_ratio FROM ("
    + _union(f"SELECT * FROM l_{c}" for c in _ALL)
    + ") WHERE k = 2 AND CAST(minority AS DOUBLE) / (SELECT total FROM n) < 0.01"
)


def drop_near_constant(spark: SparkSession, folder: str) -> DataFrame:
    """The application table without its near-constant two-valued columns."""
    return encoding.drop_near_constant(_a(spark, folder), 0.01, keep=[KEY, TARGET])


# The result for tables in which exactly doc_flag_2 and doc_flag_11 are near-constant.
DROP_NEAR_CONSTANT_SQL = "SELECT * EXCLUDE (doc_flag_2, doc_flag_11) FROM loan_applications"


# ---------------------------------------------------------------------------
# Encoding

LABEL_COLUMNS = ("contract_type", "owns_car", "owns_realty", "gender")


def label_encode(spark: SparkSession, folder: str) -> DataFrame:
    """Two-valued text columns replaced by their rank in sorted order; null last."""
    df = _a(spark, folder).select(KEY, *LABEL_COLUMNS)
    return encoding.label_encode(df, LABEL_COLUMNS)


LABEL_ENCODE_SQL = (
    "WITH "
    + ", ".join(f"l_{c} AS (SELECT DISTINCT {c} AS v FROM loan_applications WHERE {c} IS NOT NULL)" for c in LABEL_COLUMNS)
    + "\nSELECT application_id, "
    + ", ".join(
        f"CASE WHEN t.{c} IS NULL THEN (SELECT count(*) FROM l_{c}) "
        f"ELSE (SELECT count(*) FROM l_{c} WHERE l_{c}.v < t.{c}) END AS {c}"
        for c in LABEL_COLUMNS
    )
    + " FROM loan_applications t"
)


def rare_encode(spark: SparkSession, folder: str) -> DataFrame:
    """Text labels under 1% of rows merged into Rare, in all 12 text columns."""
    df = _a(spark, folder).select(KEY, *_TEXT)
    return encoding.rare_encode(df, _TEXT, threshold=0.01)


RARE_ENCODE_SQL = (
    "SELECT application_id, "
    + ", ".join(
        f"CASE WHEN {c} IS NULL THEN NULL WHEN CAST(count(*) OVER (PARTITION BY {c}) AS DOUBLE) / "
        f"count(*) OVER () < 0.01 THEN 'Rare' ELSE {c} END AS {c}"
        for c in _TEXT
    )
    + " FROM loan_applications"
)


def employer_rare_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Employer types under 1% merged into Rare, then counts, shares and default rates."""
    df = _a(spark, folder).select("employer_type", TARGET)
    merged = encoding.rare_encode(df, ["employer_type"], threshold=0.01)
    total = profile.row_count(df)
    stats = (
        merged.where(F.col("employer_type").isNotNull())
        .groupBy("employer_type")
        .agg(F.count(F.lit(1)).alias("n"), F.avg(TARGET).alias("target_mean"))
    )
    levels = stats.select(F.count(F.lit(1))).scalar()
    return stats.select(
        "employer_type", "n", (F.col("n") / total).alias("ratio"), "target_mean", levels.alias("n_levels")
    )


EMPLOYER_RARE_PROFILE_SQL = """
WITH r AS (
  SELECT CASE WHEN employer_type IS NULL THEN NULL
              WHEN CAST(count(*) OVER (PARTITION BY employer_type) AS DOUBLE) / count(*) OVER () < 0.01 THEN 'Rare'
              ELSE employer_type END AS employer_type, target
  FROM loan_applications),
s AS (SELECT employer_type, count(*) AS n, avg(target) AS target_mean FROM r
      WHERE employer_type IS NOT NULL GROUP BY employer_type)
SELECT employer_type, n, CAST(n AS DOUBLE) / (SELECT count(*) FROM loan_applications) AS ratio, target_mean,
       (SELECT count(*) FROM s) AS n_levels
FROM s
"""


# ---------------------------------------------------------------------------
# Outliers

FENCE_COLUMNS = [c for c in _NUMERIC if c not in (KEY, TARGET)]


def outlier_fences(spark: SparkSession, folder: str) -> DataFrame:
    """Interquartile fences of every numeric column but the key and target."""
    return outliers.outlier_fences(_a(spark, folder), FENCE_COLUMNS).select("column", "q1", "q3", "low", "up")


def _fence_rows(c: str) -> str:
    return (
        f"SELECT '{c}' AS \"column\", quantile_cont({_v(c)}, 0.25) AS q1, quantile_cont({_v(c)}, 0.75) AS q3, "
        f"count({_v(c)}) AS n FROM loan_applications"
    )


OUTLIER_FENCES_SQL = (
    "WITH q AS (" + _union(_fence_rows(c) for c in FENCE_COLUMNS) + ")\n"
    "SELECT \"column\", q1, q3, q1 - 1.5 * (q3 - q1) AS low, q3 + 1.5 * (q3 - q1) AS up FROM q"
)


def approx_outlier_fences(spark: SparkSession, folder: str) -> DataFrame:
    """Fences from quantiles with a bounded rank error (bounded memory per column)."""
    return outliers.outlier_fences(_a(spark, folder), FENCE_COLUMNS, relative_error=0.001).select(
        "column", "n", "q1", "q3", "low", "up"
    )


def has_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Values strictly beyond each numeric column's fences, and whether there are any."""
    return outliers.has_outliers(_a(spark, folder), FENCE_COLUMNS)


HAS_OUTLIERS_SQL = (
    "WITH q AS (" + _union(_fence_rows(c) for c in FENCE_COLUMNS) + "),\n"
    "f AS (SELECT \"column\", q1 - 1.5 * (q3 - q1) AS low, q3 + 1.5 * (q3 - q1) AS up FROM q),\n"
    "c AS ("
    + _union(
        f"SELECT '{c}' AS \"column\", "
        f"CAST(count(*) FILTER (WHERE {_v(c)} < (SELECT low FROM f WHERE \"column\" = '{c}')) AS BIGINT) AS n_below, "
        f"CAST(count(*) FILTER (WHERE {_v(c)} > (SELECT up FROM f WHERE \"column\" = '{c}')) AS BIGINT) AS n_above "
        f"FROM loan_applications"
        for c in FENCE_COLUMNS
    )
    + ")\nSELECT \"column\", n_below, n_above, n_below + n_above > 0 AS has_outliers FROM c"
)


def cap_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Incomes beyond the income fences replaced by the nearer fence."""
    df = _a(spark, folder).select(KEY, "income_total")
    return outliers.cap_outliers(df, ["income_total"])


CAP_OUTLIERS_SQL = """
WITH v AS (SELECT application_id, CASE WHEN isnan(income_total) THEN NULL ELSE income_total END AS x
           FROM loan_applications),
q AS (SELECT quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.75) AS q3 FROM v),
f AS (SELECT q1 - 1.5 * (q3 - q1) AS low, q3 + 1.5 * (q3 - q1) AS up FROM q)
SELECT application_id, CASE WHEN x > up THEN up WHEN x < low THEN low ELSE x END AS income_total FROM v, f
"""


# ---------------------------------------------------------------------------
# Summaries

SUMMARY_COLUMNS = [c for c in _NUMERIC if c != KEY]


def numeric_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Count, mean, stddev, extremes and twelve exact percentiles per numeric column."""
    return profile.numeric_summary(_a(spark, folder), SUMMARY_COLUMNS)


def approx_numeric_summary(spark: SparkSession, folder: str) -> DataFrame:
    """The numeric summary with percentiles from bounded-memory quantile sketches."""
    return profile.numeric_summary(_a(spark, folder), SUMMARY_COLUMNS, relative_error=0.001)


_PCTS = profile.SUMMARY_PERCENTILES

NUMERIC_SUMMARY_SQL = _union(
    f"SELECT '{c}' AS \"column\", count({_v(c)}) AS count, avg({_v(c)}) AS mean, stddev_samp({_v(c)}) AS stddev, "
    f"CAST(min({_v(c)}) AS DOUBLE) AS min, CAST(max({_v(c)}) AS DOUBLE) AS max, "
    + ", ".join(
        f"quantile_cont(CAST({_v(c)} AS DOUBLE), {p}) AS p{int(round(p * 100)):02d}" for p in _PCTS
    )
    + " FROM loan_applications"
    for c in SUMMARY_COLUMNS
)


def missing_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Missing count and share, rounded half to even, for columns with gaps."""
    return missing_summary_of(_a(spark, folder))


def missing_summary_of(df: DataFrame) -> DataFrame:
    return profile.missing_summary(df)


def _miss(c: str) -> str:
    return f"({c} IS NULL OR isnan({c}))" if _TYPES[c] == "double" else f"{c} IS NULL"


MISSING_SUMMARY_SQL = (
    "WITH m AS ("
    + _union(f"SELECT '{c}' AS \"column\", count(*) FILTER (WHERE {_miss(c)}) AS n_miss FROM loan_applications" for c in _ALL)
    + ")\nSELECT \"column\", n_miss, "
    "round_even(CAST(n_miss AS DOUBLE) / (SELECT count(*) FROM loan_applications) * 100, 0) / 100 AS ratio "
    "FROM m WHERE n_miss > 0"
)


def missing_target_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Default rate and labeled count with and without a gap, per column with gaps."""
    df = _a(spark, folder)
    cols = missing.columns_with_gaps(df, [c for c in df.columns if c != TARGET])
    report = missing.missing_target_profile(df, cols, TARGET)
    return report.select("column", "is_missing", "target_mean", F.col("n_target").alias("n"))


MISSING_TARGET_PROFILE_SQL = (
    "WITH f AS ("
    + _union(
        f"SELECT '{c}' AS \"column\", CAST({_miss(c)} AS BIGINT) AS is_missing, target FROM loan_applications"
        for c in _ALL
        if c != TARGET
    )
    + "),\ng AS (SELECT \"column\" FROM f GROUP BY \"column\" HAVING max(is_missing) = 1)\n"
    "SELECT f.\"column\", f.is_missing, avg(target) AS target_mean, count(target) AS n "
    "FROM f JOIN g ON f.\"column\" = g.\"column\" GROUP BY f.\"column\", f.is_missing"
)

FLAGGED_COLUMNS = ("ext_score_1", "ext_score_2", "ext_score_3", "occupation")


def application_missing_flags_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Default rate by missing flag for the external scores and occupation."""
    return missing.missing_target_profile(_a(spark, folder), FLAGGED_COLUMNS, TARGET)


APPLICATION_MISSING_FLAGS_PROFILE_SQL = (
    "WITH f AS ("
    + _union(
        f"SELECT '{c}' AS \"column\", CAST({_miss(c)} AS BIGINT) AS is_missing, target FROM loan_applications"
        for c in FLAGGED_COLUMNS
    )
    + ")\nSELECT \"column\", \"column\" || '_na_flag' AS flag_column, is_missing, count(*) AS n_rows, "
    "avg(target) AS target_mean, count(target) AS n_target FROM f GROUP BY \"column\", is_missing"
)


def application_profile_report(spark: SparkSession, folder: str) -> DataFrame:
    """Type, distinct count, role and missing values of every application column."""
    return profile.profile_report(_a(spark, folder), key_cols=[KEY])


def _role_sql(c: str, t: str) -> str:
    if c == KEY:
        return "'key'"
    if t == "string":
        return f"CASE WHEN d_{c} > 20 THEN 'high_cardinality' ELSE 'categorical' END"
    if t in ("bigint", "double"):
        return f"CASE WHEN d_{c} < 10 THEN 'categorical' ELSE 'numeric' END"
    return "'other'"


APPLICATION_PROFILE_REPORT_SQL = (
    "WITH d AS (SELECT count(*) AS total, "
    + ", ".join(
        f"CAST(count(DISTINCT {_v(c)}) AS BIGINT) AS d_{c}, CAST(count(*) FILTER (WHERE {_miss(c)}) AS BIGINT) AS m_{c}"
        for c in _ALL
    )
    + " FROM loan_applications)\n"
    + _union(
        f"SELECT '{c}' AS \"column\", '{t}' AS dtype, d_{c} AS n_distinct, {_role_sql(c, t)} AS role, "
        f"m_{c} AS n_miss, round_even(CAST(m_{c} AS DOUBLE) / total * 100, 0) / 100 AS miss_ratio FROM d"
        for c, t in APPLICATION_COLUMNS
    )
)


def application_category_target_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Count, share and default rate per level of every categorical application column."""
    df = _a(spark, folder)
    cols = profile.categorical_columns(df, key_cols=[KEY])
    return profile.level_target_profile(df, cols, TARGET)


def _categorical_condition(c: str, t: str) -> str:
    if c == KEY or t not in ("string", "bigint", "double"):
        return "false"
    return f"d.d_{c} <= 20" if t == "string" else f"d.d_{c} < 10"


APPLICATION_CATEGORY_TARGET_PROFILE_SQL = (
    "WITH d AS (SELECT "
    + ", ".join(f"count(DISTINCT {_v(c)}) AS d_{c}" for c, _ in APPLICATION_COLUMNS)
    + " FROM loan_applications),\nu AS ("
    + _union(
        f"SELECT '{c}' AS \"column\", CAST({_v(c)} AS VARCHAR) AS value, CAST(target AS DOUBLE) AS t "
        f"FROM loan_applications, d WHERE {_categorical_condition(c, t)} AND {_v(c)} IS NOT NULL"
        for c, t in APPLICATION_COLUMNS
    )
    + "),\n"
    + """levels AS (SELECT "column", value, count(*) AS n, avg(t) AS target_mean FROM u GROUP BY "column", value),
k AS (SELECT "column", count(*) AS n_levels FROM levels GROUP BY "column")
SELECT levels."column", levels.value, k.n_levels, levels.n,
       CAST(levels.n AS DOUBLE) / (SELECT count(*) FROM loan_applications) AS ratio, levels.target_mean
FROM levels JOIN k ON levels."column" = k."column"
"""
)


APPLICATION_PROPORTION_ZTEST_SQL = profile.ztest_sql("loan_applications", "target", "owns_realty = 'Y'", "owns_realty = 'N'")


def application_proportion_ztest(spark: SparkSession, folder: str) -> DataFrame:
    """Pooled z-test of default rates: realty owners against non-owners."""
    df = _a(spark, folder)
    return profile.proportion_ztest(df, TARGET, F.col("owns_realty") == "Y", F.col("owns_realty") == "N")


# ---------------------------------------------------------------------------
# Both tables


def approx_distinct_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct values per column of the passenger and application tables."""
    from tabprep.operators.sketches import approx_distinct_counts as estimate

    return estimate(passengers(spark, folder), "passenger_manifest").unionByName(
        estimate(_a(spark, folder), "loan_applications")
    )


def application_missing_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Which columns of applications tend to be missing together."""
    return missing.missing_correlation(_a(spark, folder))


APPLICATION_MISSING_CORRELATION_SQL = (
    "WITH r AS (SELECT row_number() OVER () AS id, * FROM loan_applications),\nf AS ("
    + _union(f"SELECT id, '{c}' AS c, CAST({_miss(c)} AS INT) AS m FROM r" for c in _ALL)
    + """),
g AS (SELECT c FROM f GROUP BY c HAVING min(m) = 0 AND max(m) = 1),
h AS (SELECT f.* FROM f JOIN g ON f.c = g.c)
SELECT a.c AS column_a, b.c AS column_b, CAST(sum(a.m * b.m) AS BIGINT) AS n_both,
       CAST(sum(greatest(a.m, b.m)) AS BIGINT) AS n_either, corr(a.m, b.m) AS correlation
FROM h AS a JOIN h AS b ON a.id = b.id AND a.c < b.c GROUP BY a.c, b.c
"""
)

NOT_COMPARED = (KEY, TARGET, "applied_at", "received_at")


def application_drift_report(spark: SparkSession, folder: str) -> DataFrame:
    """Whether applications without a known outcome look like the labeled ones, per column."""
    return drift.drift_report(
        _a(spark, folder), F.col(TARGET).isNull(), exclude=NOT_COMPARED, key_cols=[KEY]
    )


def _drift_classes(c: str, t: str) -> str:
    """Rows of column ``c`` as (column, class, is new), the class as text."""
    value = f"CAST({_v(c)} AS VARCHAR)"
    if t in ("bigint", "double"):
        edges = ", ".join(f"quantile_cont({_v(c)}, {i / 8})" for i in range(1, 8))
        binned = f"CAST(len(list_filter(e.edges, lambda x: x < {_v(c)})) AS VARCHAR)"
        return (
            f"SELECT '{c}' AS c, CASE WHEN {_v(c)} IS NULL THEN NULL WHEN e.n >= {profile.CAT_THRESHOLD} THEN {binned} "
            f"ELSE {value} END AS k, target IS NULL AS is_new FROM loan_applications, "
            f"(SELECT (SELECT count(DISTINCT {_v(c)}) FROM loan_applications) AS n, list_distinct([{edges}]) AS edges "
            "FROM loan_applications WHERE target IS NOT NULL) AS e"
        )
    return f"SELECT '{c}' AS c, {value} AS k, target IS NULL AS is_new FROM loan_applications"


APPLICATION_DRIFT_REPORT_SQL = (
    "WITH v AS ("
    + _union(_drift_classes(c, t) for c, t in APPLICATION_COLUMNS if c not in NOT_COMPARED)
    + f"""),
k AS (SELECT c, k, count(*) FILTER (WHERE is_new) AS a, count(*) FILTER (WHERE NOT is_new) AS e FROM v GROUP BY c, k),
s AS (SELECT *, greatest(a / sum(a) OVER (PARTITION BY c), {drift.LEAST_SHARE}) AS pa,
             greatest(e / sum(e) OVER (PARTITION BY c), {drift.LEAST_SHARE}) AS pe FROM k)
SELECT c AS "column", count(*) AS n_classes, CAST(coalesce(sum(a) FILTER (WHERE e = 0), 0) AS BIGINT) AS n_unseen,
       sum((pa - pe) * ln(pa / pe)) AS psi FROM s GROUP BY c
"""
)


def application_rank_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Which numeric application columns order applications alike, and so carry the same information."""
    df = _a(spark, folder)
    roles = profile.column_roles(df, key_cols=[KEY]).where(F.col("role") == profile.ROLE_NUMERIC)
    return rank_correlation(df, [r["column"] for r in roles.collect()])


def _rank_pair_sql(a: str, b: str) -> str:
    """Rank correlation of two columns over the rows where both have a value, if both are numeric."""
    ranks = ", ".join(
        f"rank() OVER (ORDER BY {c}) + (count(*) OVER (PARTITION BY {c}) - 1) / 2.0 AS r{c}" for c in "xy"
    )
    return (
        f"SELECT '{a}' AS column_a, '{b}' AS column_b, count(*) AS n, "
        "CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(rx, ry) END AS correlation "
        f"FROM (SELECT x, y, {ranks} FROM (SELECT {_v(a)} AS x, {_v(b)} AS y FROM loan_applications) "
        "WHERE x IS NOT NULL AND y IS NOT NULL) "
        f"HAVING (SELECT d_{a} >= {profile.CAT_THRESHOLD} AND d_{b} >= {profile.CAT_THRESHOLD} FROM d)"
    )


_RANKED = sorted(c for c in _NUMERIC if c != KEY)
APPLICATION_RANK_CORRELATION_SQL = (
    "WITH d AS (SELECT " + ", ".join(f"count(DISTINCT {_v(c)}) AS d_{c}" for c in _RANKED) + " FROM loan_applications)\n"
    + _union(_rank_pair_sql(a, b) for i, a in enumerate(_RANKED) for b in _RANKED[i + 1 :])
)

# Too many levels for a column each.
RATED_COLUMNS = ("employer_type", "occupation")
RATE_FOLDS = 5


def application_target_encoding(spark: SparkSession, folder: str) -> DataFrame:
    """Employer type and occupation as default rates that never include the row's own label.

    The rates per level are saved below one new folder, for applications still to come.
    """
    out = fresh_work_folder(spark, "target-rates")
    rated = reliable_checkpoint(
        _a(spark, folder).dropDuplicates([KEY]).select(KEY, hash_fold(KEY, RATE_FOLDS).alias("fold"), TARGET, *RATED_COLUMNS)
    )
    for c in RATED_COLUMNS:
        level_targets(rated, c, TARGET, "fold", RATE_FOLDS).write.parquet(f"{out}/{c}")
        rated = with_target_rates(rated, spark.read.parquet(f"{out}/{c}"), c, TARGET, "fold")
    return rated.drop(*RATED_COLUMNS)


def _rates_sql(c: str) -> str:
    """Rates by level and left-out fold ``x``, where fold 5 leaves none out."""
    return (
        f"l_{c} AS (SELECT {c} AS v, x, avg(target) AS r FROM a JOIN range(6) AS f(x) ON fold <> x "
        "WHERE target IS NOT NULL GROUP BY ALL)"
    )


APPLICATION_TARGET_ENCODING_SQL = (
    """WITH a AS (
  SELECT DISTINCT ON (application_id) application_id, target, employer_type, occupation,
         CAST(CAST(('0x' || substr(md5('17:' || application_id), 1, 8)) AS UBIGINT) % 5 AS BIGINT) AS fold
  FROM loan_applications),
m AS (SELECT x, avg(target) AS r FROM a JOIN range(6) AS f(x) ON fold <> x GROUP BY x),
"""
    + ",\n".join(_rates_sql(c) for c in RATED_COLUMNS)
    + """
SELECT application_id, fold, target, coalesce(e.r, m.r) AS employer_type_rate, coalesce(o.r, m.r) AS occupation_rate
FROM a LEFT JOIN m ON m.x = if(target IS NULL, 5, fold)
LEFT JOIN l_employer_type AS e ON e.x = if(target IS NULL, 5, fold) AND e.v IS NOT DISTINCT FROM employer_type
LEFT JOIN l_occupation AS o ON o.x = if(target IS NULL, 5, fold) AND o.v IS NOT DISTINCT FROM occupation
"""
)
