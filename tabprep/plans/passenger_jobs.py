"""Jobs over the passenger register: row features, cleaning, reports.

Every job takes ``(spark, folder)``, reads ``passenger_manifest`` (and, for
the voyage profile, ``voyages``) from the folder and returns a DataFrame. The
``*_SQL`` constants state the same results in plain SQL over tables of the
same names; the tests run them in DuckDB and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tabprep.functions import scalars as S
from tabprep.functions.stats import hash_split_is_test, nan_to_null
from tabprep.operators import encoding, missing, outliers, profile, scaling
from tabprep.operators.fill_error import fill_errors
from tabprep.operators.joins import salted_join
from tabprep.operators.quantiles import group_quantiles
from tabprep.plans.features import DERIVED_FEATURES, derive_passenger_features
from tabprep.sources.tables import PASSENGER_KEY, PASSENGER_TARGET, passengers, table_path, voyages

KEY = PASSENGER_KEY


def _p(spark: SparkSession, folder: str) -> DataFrame:
    return passengers(spark, folder)


# ---------------------------------------------------------------------------
# Row features


def presence_flag(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each passenger has a recorded cabin (an empty string counts)."""
    return _p(spark, folder).select(KEY, S.presence_flag("cabin").alias("new_cabin_bool"))


PRESENCE_FLAG_SQL = """
SELECT passenger_id, CAST(cabin IS NOT NULL AS BIGINT) AS new_cabin_bool
FROM passenger_manifest
"""


def char_count(spark: SparkSession, folder: str) -> DataFrame:
    """Length of each name in code points."""
    return _p(spark, folder).select(KEY, S.char_count("name").alias("new_name_letter_count"))


CHAR_COUNT_SQL = """
SELECT passenger_id, CAST(length(name) AS BIGINT) AS new_name_letter_count
FROM passenger_manifest
"""


def word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Pieces of each name split on single spaces; empty pieces count."""
    return _p(spark, folder).select(KEY, S.word_count("name").alias("new_name_word_count"))


WORD_COUNT_SQL = """
SELECT passenger_id,
       CAST(coalesce(length(name) - length(replace(name, ' ', '')) + 1, 1) AS BIGINT) AS new_name_word_count
FROM passenger_manifest
"""


def prefix_token_count(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of each name that start with 'Dr.'."""
    return _p(spark, folder).select(KEY, S.prefix_token_count("name").alias("new_name_dr"))


PREFIX_TOKEN_COUNT_SQL = r"""
SELECT passenger_id,
       CAST(len(list_filter(
         regexp_split_to_array(name, '[\p{Zs}\t\n\x0B\f\r\x1C-\x1F\x{85}\x{2028}\x{2029}]+'),
         lambda t: starts_with(t, 'Dr.'))) AS BIGINT) AS new_name_dr
FROM passenger_manifest
"""


def extract_title(spark: SparkSession, folder: str) -> DataFrame:
    """The title in each name, such as Mr, Mrs, Miss or Master."""
    return _p(spark, folder).select(KEY, S.extract_title("name").alias("new_name_title"))


EXTRACT_TITLE_SQL = r"""
SELECT passenger_id, nullif(regexp_extract(name, ' ([A-Za-z]+)\.', 1), '') AS new_name_title
FROM passenger_manifest
"""


def group_size(spark: SparkSession, folder: str) -> DataFrame:
    """Family size: siblings or spouses plus parents or children plus one."""
    return _p(spark, folder).select(KEY, S.group_size("sibsp", "parch").alias("new_family_size"))


GROUP_SIZE_SQL = """
SELECT passenger_id, CAST(sibsp + parch + 1 AS BIGINT) AS new_family_size FROM passenger_manifest
"""


def interaction(spark: SparkSession, folder: str) -> DataFrame:
    """Age times travel class."""
    return _p(spark, folder).select(KEY, S.interaction("age", "pclass").alias("new_age_pclass"))


INTERACTION_SQL = """
SELECT passenger_id, CAST(CASE WHEN isnan(age) THEN NULL ELSE age END * pclass AS DOUBLE) AS new_age_pclass
FROM passenger_manifest
"""


def alone_flag(spark: SparkSession, folder: str) -> DataFrame:
    """YES for passengers without siblings, spouses, parents or children aboard."""
    return _p(spark, folder).select(KEY, S.alone_flag("sibsp", "parch").alias("new_isalone"))


ALONE_FLAG_SQL = """
SELECT passenger_id,
       CASE WHEN sibsp + parch > 0 THEN 'NO' WHEN sibsp + parch = 0 THEN 'YES' END AS new_isalone
FROM passenger_manifest
"""


def age_band(spark: SparkSession, folder: str) -> DataFrame:
    """young, mature or senior by age."""
    return _p(spark, folder).select(KEY, S.age_band("age").alias("new_cat_age"))


AGE_BAND_SQL = """
WITH p AS (SELECT passenger_id, CASE WHEN isnan(age) THEN NULL ELSE age END AS a FROM passenger_manifest)
SELECT passenger_id,
       CASE WHEN a < 18 THEN 'young' WHEN a < 56 THEN 'mature' WHEN a >= 56 THEN 'senior' END AS new_cat_age
FROM p
"""


def age_sex_cross(spark: SparkSession, folder: str) -> DataFrame:
    """Age band followed by sex, for the exact values male and female."""
    return _p(spark, folder).select(KEY, S.age_sex_cross("age", "sex").alias("new_cat_age_sex"))


AGE_SEX_CROSS_SQL = """
WITH p AS (
  SELECT passenger_id, sex,
         CASE WHEN isnan(age) THEN NULL WHEN age < 18 THEN 'young' WHEN age < 56 THEN 'mature'
              WHEN age >= 56 THEN 'senior' END AS band
  FROM passenger_manifest)
SELECT passenger_id,
       CASE WHEN band IS NOT NULL AND sex IN ('male', 'female') THEN band || sex END AS new_cat_age_sex
FROM p
"""


def leading_code(spark: SparkSession, folder: str) -> DataFrame:
    """The deck: the cabin code's leading ASCII letter."""
    return _p(spark, folder).select(KEY, S.leading_code("cabin").alias("deck"))


LEADING_CODE_SQL = """
SELECT passenger_id, nullif(regexp_extract(cabin, '^([A-Za-z])', 1), '') AS deck FROM passenger_manifest
"""


def passenger_derived_features(spark: SparkSession, folder: str) -> DataFrame:
    """All ten derived features from raw ages, in one projection."""
    return derive_passenger_features(_p(spark, folder)).select(KEY, *DERIVED_FEATURES)


PASSENGER_DERIVED_FEATURES_SQL = r"""
WITH p AS (
  SELECT *, CASE WHEN isnan(age) THEN NULL ELSE age END AS a FROM passenger_manifest),
b AS (
  SELECT *, CASE WHEN a < 18 THEN 'young' WHEN a < 56 THEN 'mature' WHEN a >= 56 THEN 'senior' END AS band FROM p)
SELECT passenger_id,
  CAST(cabin IS NOT NULL AS BIGINT) AS new_cabin_bool,
  CAST(length(name) AS BIGINT) AS new_name_letter_count,
  CAST(coalesce(length(name) - length(replace(name, ' ', '')) + 1, 1) AS BIGINT) AS new_name_word_count,
  CAST(len(list_filter(
    regexp_split_to_array(name, '[\p{Zs}\t\n\x0B\f\r\x1C-\x1F\x{85}\x{2028}\x{2029}]+'),
    lambda t: starts_with(t, 'Dr.'))) AS BIGINT) AS new_name_dr,
  nullif(regexp_extract(name, ' ([A-Za-z]+)\.', 1), '') AS new_name_title,
  CAST(sibsp + parch + 1 AS BIGINT) AS new_family_size,
  CAST(a * pclass AS DOUBLE) AS new_age_pclass,
  CASE WHEN sibsp + parch > 0 THEN 'NO' WHEN sibsp + parch = 0 THEN 'YES' END AS new_isalone,
  band AS new_cat_age,
  CASE WHEN band IS NOT NULL AND sex IN ('male', 'female') THEN band || sex END AS new_cat_age_sex
FROM b
"""


def missing_flags(spark: SparkSession, folder: str) -> DataFrame:
    """0/1 missing flags for age (NaN included), cabin and port."""
    df = _p(spark, folder)
    return missing.missing_flags(df, ["age", "cabin", "embarked"]).select(
        KEY, "age_na_flag", "cabin_na_flag", "embarked_na_flag"
    )


MISSING_FLAGS_SQL = """
SELECT passenger_id,
       CAST(age IS NULL OR isnan(age) AS BIGINT) AS age_na_flag,
       CAST(cabin IS NULL AS BIGINT) AS cabin_na_flag,
       CAST(embarked IS NULL AS BIGINT) AS embarked_na_flag
FROM passenger_manifest
"""


# ---------------------------------------------------------------------------
# Projections


def upper_columns(spark: SparkSession, folder: str) -> DataFrame:
    """The passenger table with upper-case column names; fails on a collision."""
    df = _p(spark, folder)
    upper = [c.upper() for c in df.columns]
    if len(set(upper)) != len(upper):
        raise ValueError("upper-casing would merge columns: " + ", ".join(df.columns))
    return df.toDF(*upper)


UPPER_COLUMNS_SQL = """
SELECT passenger_id AS PASSENGER_ID, voyage_id AS VOYAGE_ID, survived AS SURVIVED, pclass AS PCLASS,
       name AS NAME, sex AS SEX, age AS AGE, sibsp AS SIBSP, parch AS PARCH, ticket AS TICKET,
       fare AS FARE, cabin AS CABIN, embarked AS EMBARKED, recorded_at AS RECORDED_AT
FROM passenger_manifest
"""


def drop_columns_checked(df: DataFrame, columns: list[str]) -> DataFrame:
    """``df.drop`` that fails on a name the table lacks instead of ignoring it."""
    unknown = [c for c in columns if c not in df.columns]
    if unknown:
        raise ValueError(f"cannot drop unknown columns: {unknown}")
    return df.select(*[profile.col(c) for c in df.columns if c not in columns])


def drop_columns(spark: SparkSession, folder: str) -> DataFrame:
    """The passenger table without cabin, ticket and name."""
    return drop_columns_checked(_p(spark, folder), ["cabin", "ticket", "name"])


DROP_COLUMNS_SQL = """
SELECT passenger_id, voyage_id, survived, pclass, sex, age, sibsp, parch, fare, embarked, recorded_at
FROM passenger_manifest
"""


# ---------------------------------------------------------------------------
# Outliers

_FENCES_CTE = """
v AS (SELECT CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS x FROM passenger_manifest),
q AS (SELECT quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.75) AS q3 FROM v),
f AS (SELECT q1 - 1.5 * (q3 - q1) AS low, q3 + 1.5 * (q3 - q1) AS up FROM q)
"""


def outlier_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Passengers whose age lies strictly outside the age fences, all columns."""
    return outliers.outlier_rows(_p(spark, folder), "age")


def outlier_passenger_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Just the keys of the age outliers."""
    return outliers.outlier_keys(_p(spark, folder), "age", KEY)


OUTLIER_ROWS_SQL = (
    "WITH "
    + _FENCES_CTE.format(c="age")
    + """
SELECT p.* FROM passenger_manifest p, f
WHERE CASE WHEN isnan(p.age) THEN NULL ELSE p.age END < f.low
   OR CASE WHEN isnan(p.age) THEN NULL ELSE p.age END > f.up
"""
)


def remove_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """The passenger table without fare outliers; missing fares stay."""
    return outliers.remove_outliers(_p(spark, folder), "fare")


REMOVE_OUTLIERS_SQL = (
    "WITH "
    + _FENCES_CTE.format(c="fare")
    + """
SELECT p.* FROM passenger_manifest p, f
WHERE NOT coalesce(CASE WHEN isnan(p.fare) THEN NULL ELSE p.fare END < f.low
                OR CASE WHEN isnan(p.fare) THEN NULL ELSE p.fare END > f.up, false)
"""
)


def numeric_capping_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per numeric column: role, fences, outlier counts and whether the recipe caps it."""
    df = _p(spark, folder)
    cols = profile.numeric_columns(df, exclude=[KEY, "voyage_id"])
    # Roles compare distinct counts with 10 only: sketch-screened counts suffice.
    distinct = profile.bounded_distinct_counts(df, cols, 10)
    fences = outliers.fit_fences(df, cols)
    counts = outliers.outlier_counts(df, fences)
    small = {c: distinct[c] is not None and distinct[c] < 10 for c in cols}
    roles = F.create_map(
        *[x for c in cols for x in (F.lit(c), F.lit("categorical" if small[c] else "numeric"))]
    )
    lows = F.create_map(*[x for c in cols for x in (F.lit(c), F.lit(fences[c][0]).cast("double"))])
    ups = F.create_map(*[x for c in cols for x in (F.lit(c), F.lit(fences[c][1]).cast("double"))])
    role = roles[F.col("column")]
    return counts.select(
        "column",
        role.alias("role"),
        lows[F.col("column")].alias("low"),
        ups[F.col("column")].alias("up"),
        "n_below",
        "n_above",
        ((role == "numeric") & F.col("has_outliers")).alias("capped"),
    )


def grouped_fare_fences(spark: SparkSession, folder: str) -> DataFrame:
    """Fare fences, outlier counts and mean capped fare within each travel class."""
    return outliers.grouped_fences(_p(spark, folder), "fare", "pclass").select(
        "pclass", "n", "low", "up", "n_below", "n_above", F.col("mean_capped").alias("mean_capped_fare")
    )


GROUPED_FARE_FENCES_SQL = """
WITH v AS (SELECT pclass, CASE WHEN isnan(fare) THEN NULL ELSE fare END AS x
           FROM passenger_manifest WHERE pclass IS NOT NULL),
f AS (SELECT pclass, count(*) AS n, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.75) AS q3
      FROM v GROUP BY pclass),
g AS (SELECT pclass, n, q1 - 1.5 * (q3 - q1) AS low, q3 + 1.5 * (q3 - q1) AS up FROM f)
SELECT g.pclass, g.n, g.low, g.up,
       CAST(count(*) FILTER (WHERE v.x < g.low) AS BIGINT) AS n_below,
       CAST(count(*) FILTER (WHERE v.x > g.up) AS BIGINT) AS n_above,
       avg(CASE WHEN v.x > g.up THEN g.up WHEN v.x < g.low THEN g.low ELSE v.x END) AS mean_capped_fare
FROM g JOIN v ON g.pclass = v.pclass
GROUP BY g.pclass, g.n, g.low, g.up
"""


# ---------------------------------------------------------------------------
# Missing values and imputation


def _titled(df: DataFrame) -> DataFrame:
    return df.withColumn("title", S.extract_title("name"))


def impute_group_median(spark: SparkSession, folder: str) -> DataFrame:
    """Missing ages filled with the median age of the passenger's title."""
    df = _titled(_p(spark, folder))
    filled = missing.impute_group_median(df, "age", "title")
    return filled.select(KEY, "title", "age")


def approx_group_median_impute(spark: SparkSession, folder: str) -> DataFrame:
    """As the title-median fill, with medians from bounded-memory quantile sketches."""
    df = _titled(_p(spark, folder))
    filled = missing.impute_group_median(df, "age", "title", relative_error=0.001)
    return filled.select(KEY, "title", "age")


IMPUTE_GROUP_MEDIAN_SQL = r"""
WITH p AS (
  SELECT passenger_id, nullif(regexp_extract(name, ' ([A-Za-z]+)\.', 1), '') AS title,
         CASE WHEN isnan(age) THEN NULL ELSE age END AS age
  FROM passenger_manifest),
m AS (SELECT title, median(age) AS med FROM p WHERE title IS NOT NULL GROUP BY title)
SELECT p.passenger_id, p.title, coalesce(p.age, m.med) AS age
FROM p LEFT JOIN m ON p.title = m.title
"""


def impute_mode(spark: SparkSession, folder: str) -> DataFrame:
    """Gaps in low-cardinality text columns filled with the column's mode."""
    df = _p(spark, folder).select(KEY, "sex", "cabin", "embarked", "ticket")
    return missing.impute_mode(df, ["sex", "cabin", "embarked", "ticket"])


_MODE_CTE = """
k_{c} AS (SELECT count(DISTINCT {c}) + max(CASE WHEN {c} IS NULL THEN 1 ELSE 0 END) AS k,
                 count({c}) AS present FROM passenger_manifest),
m_{c} AS (SELECT {c} AS mode FROM passenger_manifest WHERE {c} IS NOT NULL
          GROUP BY {c} ORDER BY count(*) DESC, {c} LIMIT 1)"""

IMPUTE_MODE_SQL = (
    "WITH "
    + ",".join(_MODE_CTE.format(c=c) for c in ("sex", "cabin", "embarked", "ticket"))
    + """
SELECT p.passenger_id,
  CASE WHEN k_sex.k <= 10 AND k_sex.present > 0 THEN coalesce(p.sex, m_sex.mode) ELSE p.sex END AS sex,
  CASE WHEN k_cabin.k <= 10 AND k_cabin.present > 0 THEN coalesce(p.cabin, m_cabin.mode) ELSE p.cabin END AS cabin,
  CASE WHEN k_embarked.k <= 10 AND k_embarked.present > 0
       THEN coalesce(p.embarked, m_embarked.mode) ELSE p.embarked END AS embarked,
  CASE WHEN k_ticket.k <= 10 AND k_ticket.present > 0
       THEN coalesce(p.ticket, m_ticket.mode) ELSE p.ticket END AS ticket
FROM passenger_manifest p
CROSS JOIN k_sex CROSS JOIN k_cabin CROSS JOIN k_embarked CROSS JOIN k_ticket
LEFT JOIN m_sex ON true LEFT JOIN m_cabin ON true LEFT JOIN m_embarked ON true LEFT JOIN m_ticket ON true
"""
)


def title_age_medians(spark: SparkSession, folder: str) -> DataFrame:
    """Per title: rows, missing ages and the median age after capping to the age fences."""
    df = _titled(_p(spark, folder))
    fence = outliers.fit_fences(df, ["age"])["age"]
    age = outliers.capped(nan_to_null("age"), *fence)
    return group_quantiles(df.select("title", age.alias("age")), "age", [0.5], "title").select(
        "title",
        F.col("n_rows").alias("n"),
        (F.col("n_rows") - F.col("n")).alias("n_missing_age"),
        F.col("q")[0].alias("median_capped_age"),
    )


TITLE_AGE_MEDIANS_SQL = (
    "WITH "
    + _FENCES_CTE.format(c="age")
    + r""",
p AS (SELECT nullif(regexp_extract(name, ' ([A-Za-z]+)\.', 1), '') AS title,
             CASE WHEN isnan(age) THEN NULL ELSE age END AS x FROM passenger_manifest),
c AS (SELECT p.title, p.x, CASE WHEN p.x > f.up THEN f.up WHEN p.x < f.low THEN f.low ELSE p.x END AS capped
      FROM p, f)
SELECT title, count(*) AS n, CAST(count(*) - count(x) AS BIGINT) AS n_missing_age,
       median(capped) AS median_capped_age
FROM c WHERE title IS NOT NULL GROUP BY title
"""
)


def fitted_transform_apply(spark: SparkSession, folder: str) -> DataFrame:
    """Fences, title age medians and the port mode learned on labeled rows, applied to unlabeled ones."""
    from tabprep.plans.modeling import fit_or_load, model_path
    from tabprep.plans.recipes import fit_passenger_cleaning

    df = _titled(_p(spark, folder))
    labeled = df.where(F.col(PASSENGER_TARGET).isNotNull())
    unlabeled = df.where(F.col(PASSENGER_TARGET).isNull())
    # The fitted statistics are saved, so other tables can be cleaned alike.
    model = fit_or_load(
        spark,
        model_path(spark, "passenger-cleaning", table_path(folder, "passenger_manifest")),
        lambda: fit_passenger_cleaning(labeled),
    )
    return model.transform(unlabeled).select(KEY, "age", "fare", "embarked")


FITTED_TRANSFORM_APPLY_SQL = r"""
WITH p AS (
  SELECT passenger_id, survived, embarked,
         nullif(regexp_extract(name, ' ([A-Za-z]+)\.', 1), '') AS title,
         CASE WHEN isnan(age) THEN NULL ELSE age END AS a,
         CASE WHEN isnan(fare) THEN NULL ELSE fare END AS f
  FROM passenger_manifest),
fit AS (SELECT * FROM p WHERE survived IS NOT NULL),
q AS (SELECT quantile_cont(a, 0.25) AS a1, quantile_cont(a, 0.75) AS a3,
             quantile_cont(f, 0.25) AS f1, quantile_cont(f, 0.75) AS f3 FROM fit),
fe AS (SELECT a1 - 1.5 * (a3 - a1) AS alow, a3 + 1.5 * (a3 - a1) AS aup,
              f1 - 1.5 * (f3 - f1) AS flow, f3 + 1.5 * (f3 - f1) AS fup FROM q),
capped AS (
  SELECT p.*, CASE WHEN a > aup THEN aup WHEN a < alow THEN alow ELSE a END AS ca,
         CASE WHEN f > fup THEN fup WHEN f < flow THEN flow ELSE f END AS cf
  FROM p CROSS JOIN fe),
med AS (SELECT title, median(ca) AS m FROM capped WHERE survived IS NOT NULL AND title IS NOT NULL GROUP BY title),
mode AS (SELECT embarked AS v FROM fit WHERE embarked IS NOT NULL GROUP BY embarked ORDER BY count(*) DESC, embarked LIMIT 1)
SELECT c.passenger_id, coalesce(c.ca, med.m) AS age, c.cf AS fare, coalesce(c.embarked, (SELECT v FROM mode)) AS embarked
FROM capped c LEFT JOIN med ON c.title = med.title
WHERE c.survived IS NULL
"""


def numeric_capping_sql(columns: list[str]) -> str:
    """SQL of the capping report over the named numeric passenger columns."""
    parts = []
    for c in columns:
        v = f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END" if c in ("age", "fare") else c
        parts.append(
            f"""SELECT '{c}' AS "column", count(DISTINCT {v}) AS d, quantile_cont({v}, 0.25) AS q1,
                quantile_cont({v}, 0.75) AS q3 FROM passenger_manifest"""
        )
    counts = []
    for c in columns:
        v = f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END" if c in ("age", "fare") else c
        counts.append(
            f"""SELECT '{c}' AS "column", count(*) FILTER (WHERE {v} < f.low) AS n_below,
                count(*) FILTER (WHERE {v} > f.up) AS n_above
                FROM passenger_manifest, f WHERE f."column" = '{c}'"""
        )
    return (
        "WITH s AS (" + "\nUNION ALL\n".join(parts) + "),\n"
        "f AS (SELECT \"column\", d, q1 - 1.5 * (q3 - q1) AS low, q3 + 1.5 * (q3 - q1) AS up FROM s),\n"
        "c AS (" + "\nUNION ALL\n".join(counts) + ")\n"
        "SELECT f.\"column\", CASE WHEN f.d < 10 THEN 'categorical' ELSE 'numeric' END AS role, f.low, f.up,\n"
        "       CAST(c.n_below AS BIGINT) AS n_below, CAST(c.n_above AS BIGINT) AS n_above,\n"
        "       f.d >= 10 AND c.n_below + c.n_above > 0 AS capped\n"
        "FROM f JOIN c ON f.\"column\" = c.\"column\""
    )


NUMERIC_CAPPING_REPORT_SQL = numeric_capping_sql(["survived", "pclass", "age", "sibsp", "parch", "fare"])


# ---------------------------------------------------------------------------
# Reports


def table_overview(spark: SparkSession, folder: str) -> DataFrame:
    """Row and column counts of the passenger table."""
    return profile.table_overview(_p(spark, folder))


def table_preview(spark: SparkSession, folder: str) -> DataFrame:
    """The five rows with the smallest passenger_id."""
    return profile.preview(_p(spark, folder), [KEY], 5)


TABLE_OVERVIEW_SQL = """
SELECT CAST(count(*) AS BIGINT) AS n_rows, CAST(14 AS BIGINT) AS n_columns FROM passenger_manifest
"""


def column_roles(spark: SparkSession, folder: str) -> DataFrame:
    """Role of every passenger column from its type and distinct count."""
    return profile.column_roles(_p(spark, folder), key_cols=[KEY])


def _role_row(c: str, dtype: str) -> str:
    if dtype == "string":
        role = f"CASE WHEN d.{c} > 20 THEN 'high_cardinality' ELSE 'categorical' END"
    elif dtype in ("bigint", "double"):
        role = f"CASE WHEN d.{c} < 10 THEN 'categorical' ELSE 'numeric' END"
    else:
        role = "'other'"
    if c == KEY:
        role = "'key'"
    return f"SELECT '{c}' AS \"column\", '{dtype}' AS dtype, d.{c} AS n_distinct, {role} AS role FROM d"


_PASSENGER_TYPES = (
    ("passenger_id", "bigint"),
    ("voyage_id", "bigint"),
    ("survived", "bigint"),
    ("pclass", "bigint"),
    ("name", "string"),
    ("sex", "string"),
    ("age", "double"),
    ("sibsp", "bigint"),
    ("parch", "bigint"),
    ("ticket", "string"),
    ("fare", "double"),
    ("cabin", "string"),
    ("embarked", "string"),
    ("recorded_at", "timestamp_ntz"),
)

COLUMN_ROLES_SQL = (
    "WITH d AS (SELECT "
    + ", ".join(
        f"CAST(count(DISTINCT CASE WHEN isnan({c}) THEN NULL ELSE {c} END) AS BIGINT) AS {c}"
        if t == "double"
        else f"CAST(count(DISTINCT {c}) AS BIGINT) AS {c}"
        for c, t in _PASSENGER_TYPES
    )
    + " FROM passenger_manifest)\n"
    + "\nUNION ALL\n".join(_role_row(c, t) for c, t in _PASSENGER_TYPES)
)


def category_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Count and percent of each embarkation code."""
    return profile.category_summary(_p(spark, folder), "embarked")


CATEGORY_SUMMARY_SQL = """
SELECT embarked AS value, count(*) AS n,
       CAST(count(*) AS DOUBLE) * 100.0 / (SELECT count(*) FROM passenger_manifest) AS percent
FROM passenger_manifest WHERE embarked IS NOT NULL GROUP BY embarked
"""

PASSENGER_PROFILE_COLUMNS = ("sex", "embarked", "pclass", "sibsp", "parch", "survived")


def category_target_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Count, share and survival rate per level of the categorical passenger columns."""
    return profile.level_target_profile(_p(spark, folder), PASSENGER_PROFILE_COLUMNS, PASSENGER_TARGET)


_LEVEL_PROFILE_TAIL = """
levels AS (SELECT "column", value, count(*) AS n, avg(t) AS target_mean FROM u GROUP BY "column", value),
k AS (SELECT "column", count(*) AS n_levels FROM levels GROUP BY "column")
SELECT levels."column", levels.value, k.n_levels, levels.n,
       CAST(levels.n AS DOUBLE) / (SELECT count(*) FROM {table}) AS ratio, levels.target_mean
FROM levels JOIN k ON levels."column" = k."column"
"""

CATEGORY_TARGET_PROFILE_SQL = (
    """
WITH s AS (
  SELECT CAST(survived AS DOUBLE) AS t, sex, embarked, CAST(pclass AS VARCHAR) AS pclass,
         CAST(sibsp AS VARCHAR) AS sibsp, CAST(parch AS VARCHAR) AS parch, CAST(survived AS VARCHAR) AS survived
  FROM passenger_manifest),
u AS (UNPIVOT s ON sex, embarked, pclass, sibsp, parch, survived INTO NAME "column" VALUE value),"""
    + _LEVEL_PROFILE_TAIL.format(table="passenger_manifest")
)


def derived_feature_survival_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Survival rate and share per level of five derived features."""
    df = derive_passenger_features(_p(spark, folder))
    cols = ["new_name_title", "new_family_size", "new_isalone", "new_cat_age", "new_cat_age_sex"]
    return profile.level_target_profile(df, cols, PASSENGER_TARGET)


DERIVED_FEATURE_SURVIVAL_PROFILE_SQL = (
    r"""
WITH s AS (
  SELECT CAST(survived AS DOUBLE) AS t,
         nullif(regexp_extract(name, ' ([A-Za-z]+)\.', 1), '') AS new_name_title,
         CAST(sibsp + parch + 1 AS VARCHAR) AS new_family_size,
         CASE WHEN sibsp + parch > 0 THEN 'NO' WHEN sibsp + parch = 0 THEN 'YES' END AS new_isalone,
         CASE WHEN isnan(age) THEN NULL WHEN age < 18 THEN 'young' WHEN age < 56 THEN 'mature'
              WHEN age >= 56 THEN 'senior' END AS new_cat_age,
         sex
  FROM passenger_manifest),
s2 AS (SELECT t, new_name_title, new_family_size, new_isalone, new_cat_age,
              CASE WHEN new_cat_age IS NOT NULL AND sex IN ('male', 'female') THEN new_cat_age || sex END
                AS new_cat_age_sex FROM s),
u AS (UNPIVOT s2 ON new_name_title, new_family_size, new_isalone, new_cat_age, new_cat_age_sex
      INTO NAME "column" VALUE value),"""
    + _LEVEL_PROFILE_TAIL.format(table="passenger_manifest")
)


def title_rare_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Titles under 1% merged into Rare, then count, share and survival rate per title."""
    df = _titled(_p(spark, folder)).select("title", PASSENGER_TARGET)
    merged = encoding.rare_encode(df, ["title"], threshold=0.01)
    total = profile.row_count(df)
    return (
        merged.where(F.col("title").isNotNull())
        .groupBy("title")
        .agg(F.count(F.lit(1)).alias("n"), F.avg(PASSENGER_TARGET).alias("target_mean"))
        .select("title", "n", (F.col("n") / total).alias("ratio"), "target_mean")
    )


TITLE_RARE_PROFILE_SQL = r"""
WITH p AS (SELECT nullif(regexp_extract(name, ' ([A-Za-z]+)\.', 1), '') AS title, survived
           FROM passenger_manifest),
n AS (SELECT count(*) AS total FROM passenger_manifest),
c AS (SELECT title, count(*) AS k FROM p WHERE title IS NOT NULL GROUP BY title),
r AS (SELECT CASE WHEN CAST(c.k AS DOUBLE) / n.total < 0.01 THEN 'Rare' ELSE p.title END AS title, p.survived
      FROM p JOIN c ON p.title = c.title CROSS JOIN n)
SELECT title, count(*) AS n, CAST(count(*) AS DOUBLE) / (SELECT total FROM n) AS ratio,
       avg(survived) AS target_mean
FROM r GROUP BY title
"""


def histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Fare counts in 20 equal-width bins from the smallest to the largest fare."""
    return profile.histogram(_p(spark, folder), "fare", 20)


HISTOGRAM_SQL = """
WITH v AS (SELECT CASE WHEN isnan(fare) THEN NULL ELSE fare END AS x FROM passenger_manifest),
m AS (SELECT min(x) AS lo0, max(x) AS hi0 FROM v WHERE x IS NOT NULL),
e AS (SELECT CASE WHEN lo0 = hi0 THEN lo0 - 0.5 ELSE lo0 END AS lo,
             CASE WHEN lo0 = hi0 THEN hi0 + 0.5 ELSE hi0 END AS hi FROM m WHERE lo0 IS NOT NULL),
w AS (SELECT lo, hi, (hi - lo) / 20.0 AS width FROM e),
b AS (SELECT least(CAST(floor((v.x - w.lo) / w.width) AS BIGINT) + 1, 20) AS bin
      FROM v, w WHERE v.x IS NOT NULL),
c AS (SELECT bin, count(*) AS n FROM b GROUP BY bin),
g AS (SELECT CAST(i AS BIGINT) AS bin FROM w, range(1, 21) t(i))
SELECT g.bin, w.lo + (g.bin - 1) * w.width AS bin_lo, w.lo + g.bin * w.width AS bin_hi,
       CAST(coalesce(c.n, 0) AS BIGINT) AS n
FROM g CROSS JOIN w LEFT JOIN c ON g.bin = c.bin
"""


def density_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Gaussian kernel density of ages at 200 points, also scaled to histogram counts."""
    return profile.density_curve(_p(spark, folder), "age", 200, 20)


DENSITY_CURVE_SQL = """
WITH v AS (SELECT CASE WHEN isnan(age) THEN NULL ELSE age END AS x FROM passenger_manifest),
s AS (SELECT count(x) AS n, stddev_samp(x) AS sd, min(x) AS lo, max(x) AS hi FROM v),
h AS (SELECT n, lo, hi, sd * pow(CAST(n AS DOUBLE), -0.2) AS bw FROM s WHERE n >= 2 AND sd > 0),
d AS (SELECT x, CAST(count(*) AS DOUBLE) AS w FROM v WHERE x IS NOT NULL GROUP BY x),
g AS (SELECT CAST(j AS BIGINT) AS point, lo + j * ((hi - lo) / 199.0) AS gx FROM h, range(0, 200) t(j)),
k AS (SELECT g.point, g.gx, sum(d.w * exp(-0.5 * pow((g.gx - d.x) / h.bw, 2)) / sqrt(2 * pi())) AS ks
      FROM g CROSS JOIN d CROSS JOIN h GROUP BY g.point, g.gx)
SELECT k.point, k.gx AS x, k.ks / (h.n * h.bw) AS density,
       k.ks / (h.n * h.bw) * h.n * (h.hi - h.lo) / 20.0 AS scaled
FROM k CROSS JOIN h
"""


def proportion_ztest(spark: SparkSession, folder: str) -> DataFrame:
    """Pooled z-test of survival between passengers with and without a cabin."""
    df = _p(spark, folder)
    return profile.proportion_ztest(df, PASSENGER_TARGET, F.col("cabin").isNotNull(), F.col("cabin").isNull())


PROPORTION_ZTEST_SQL = profile.ztest_sql("passenger_manifest", "survived", "cabin IS NOT NULL", "cabin IS NULL")


# ---------------------------------------------------------------------------
# Keys, copies and groups


def dedup_with_counts(df: DataFrame, key: str = KEY) -> DataFrame:
    """One row per key (copies are identical) with ``n_copies``, the rows it stood for."""
    others = [c for c in df.columns if c != key]
    return df.groupBy(key).agg(*[F.any_value(c).alias(c) for c in others], F.count(F.lit(1)).alias("n_copies"))


def manifest_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """One row per passenger with the number of copies, written as a table and read back."""
    from tabprep.session import output_folder
    from tabprep.sources.sinks import write_table

    out = output_folder(spark, "passenger_manifest_dedup", folder)
    write_table(dedup_with_counts(_p(spark, folder)), out)
    return spark.read.parquet(out)


MANIFEST_DEDUP_SQL = """
SELECT passenger_id, any_value(voyage_id) AS voyage_id, any_value(survived) AS survived,
       any_value(pclass) AS pclass, any_value(name) AS name, any_value(sex) AS sex, any_value(age) AS age,
       any_value(sibsp) AS sibsp, any_value(parch) AS parch, any_value(ticket) AS ticket,
       any_value(fare) AS fare, any_value(cabin) AS cabin, any_value(embarked) AS embarked,
       any_value(recorded_at) AS recorded_at, count(*) AS n_copies
FROM passenger_manifest GROUP BY passenger_id
"""


def distinct_passengers(df: DataFrame) -> DataFrame:
    """One row per passenger_id (copies are identical)."""
    return df.dropDuplicates([KEY])


def ticket_group_size(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct passengers per ticket and the fare per person.

    Sizes are distinct passenger ids per ticket, counted from the raw rows
    over two columns (copies of a passenger share its ticket), and joined
    back on the ticket; tickets holding a large share of passengers are
    salted so no single task receives all their rows.
    """
    raw = _p(spark, folder)
    people = distinct_passengers(raw.select(KEY, "ticket", "fare"))
    sizes = raw.where(F.col("ticket").isNotNull()).groupBy("ticket").agg(
        F.count_distinct(KEY).alias("ticket_group_size")
    )
    joined = salted_join(people, sizes, "ticket", "ticket_group_size", salt_by=[KEY])
    size = F.coalesce(F.col("ticket_group_size"), F.lit(1)).cast("long")
    return joined.select(
        KEY, "ticket", size.alias("ticket_group_size"), (nan_to_null("fare") / size).alias("fare_per_person")
    )


TICKET_GROUP_SIZE_SQL = """
WITH p AS (SELECT DISTINCT passenger_id, ticket, fare FROM passenger_manifest),
s AS (SELECT ticket, count(*) AS k FROM p WHERE ticket IS NOT NULL GROUP BY ticket)
SELECT p.passenger_id, p.ticket, CAST(coalesce(s.k, 1) AS BIGINT) AS ticket_group_size,
       CASE WHEN isnan(p.fare) THEN NULL ELSE p.fare END / coalesce(s.k, 1) AS fare_per_person
FROM p LEFT JOIN s ON p.ticket = s.ticket
"""


def voyage_survival_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per voyage: passengers, labeled passengers, survival rate and median fare."""
    people = distinct_passengers(_p(spark, folder).select(KEY, "voyage_id", PASSENGER_TARGET, "fare"))
    stats = people.groupBy("voyage_id").agg(
        F.count(F.lit(1)).alias("n_passengers"),
        F.count(PASSENGER_TARGET).alias("n_labeled"),
        F.avg(PASSENGER_TARGET).alias("survival_rate"),
    )
    fares = group_quantiles(people.select("voyage_id", nan_to_null("fare").alias("fare")), "fare", [0.5], "voyage_id")
    stats = stats.join(fares.select("voyage_id", F.col("q")[0].alias("median_fare")), "voyage_id", "left")
    ships = voyages(spark, folder).select("voyage_id", "ship_name")
    return ships.join(stats, "voyage_id", "left").select(
        "voyage_id",
        "ship_name",
        F.coalesce("n_passengers", F.lit(0)).cast("long").alias("n_passengers"),
        F.coalesce("n_labeled", F.lit(0)).cast("long").alias("n_labeled"),
        "survival_rate",
        "median_fare",
    )


VOYAGE_SURVIVAL_PROFILE_SQL = """
WITH p AS (SELECT DISTINCT passenger_id, voyage_id, survived, fare FROM passenger_manifest),
s AS (SELECT voyage_id, count(*) AS n_passengers, count(survived) AS n_labeled,
             avg(survived) AS survival_rate,
             median(CASE WHEN isnan(fare) THEN NULL ELSE fare END) AS median_fare
      FROM p GROUP BY voyage_id)
SELECT v.voyage_id, v.ship_name, CAST(coalesce(s.n_passengers, 0) AS BIGINT) AS n_passengers,
       CAST(coalesce(s.n_labeled, 0) AS BIGINT) AS n_labeled, s.survival_rate, s.median_fare
FROM voyages v LEFT JOIN s ON v.voyage_id = s.voyage_id
"""


def deck_survival_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per deck letter of the cabin code: passengers, labeled ones and survival rate.

    Repeats count once; passengers without a deck letter form the null deck.
    """
    people = distinct_passengers(_p(spark, folder).select(KEY, "cabin", PASSENGER_TARGET))
    return people.groupBy(S.leading_code("cabin").alias("deck")).agg(
        F.count(F.lit(1)).alias("n_passengers"),
        F.count(PASSENGER_TARGET).alias("n_labeled"),
        F.avg(PASSENGER_TARGET).alias("survival_rate"),
    )


DECK_SURVIVAL_PROFILE_SQL = """
WITH p AS (SELECT DISTINCT passenger_id, cabin, survived FROM passenger_manifest)
SELECT nullif(regexp_extract(cabin, '^([A-Za-z])', 1), '') AS deck, count(*) AS n_passengers,
       count(survived) AS n_labeled, avg(survived) AS survival_rate
FROM p GROUP BY 1
"""


# ---------------------------------------------------------------------------
# Encoding and binning


def one_hot_encode(spark: SparkSession, folder: str) -> DataFrame:
    """Dummies for class and sibling count, first sorted level dropped."""
    df = _p(spark, folder).select(KEY, "pclass", "sibsp")
    return encoding.one_hot_encode(df, ["pclass", "sibsp"])


def quantile_bin(spark: SparkSession, folder: str) -> DataFrame:
    """Fare quartile group, numbered from 0; bins closed on the right."""
    df = _p(spark, folder).select(KEY, "fare")
    return scaling.quantile_bin(df, "fare", 4, output="fare_bin").select(KEY, "fare_bin")


# The dummies of class and sibling count for the levels the register holds.
ONE_HOT_ENCODE_SQL = """
SELECT passenger_id,
       CAST(coalesce(pclass = 2, false) AS BIGINT) AS pclass_2, CAST(coalesce(pclass = 3, false) AS BIGINT) AS pclass_3,
       CAST(coalesce(sibsp = 1, false) AS BIGINT) AS sibsp_1, CAST(coalesce(sibsp = 2, false) AS BIGINT) AS sibsp_2,
       CAST(coalesce(sibsp = 3, false) AS BIGINT) AS sibsp_3, CAST(coalesce(sibsp = 4, false) AS BIGINT) AS sibsp_4,
       CAST(coalesce(sibsp = 5, false) AS BIGINT) AS sibsp_5, CAST(coalesce(sibsp = 8, false) AS BIGINT) AS sibsp_8
FROM passenger_manifest
"""


def fare_band_survival_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per fare quartile group (0-3, null for a missing fare): rows, labeled rows, survival rate.

    Quartile edges come from all non-null fares, repeats included, as in the
    fare binning; the profile counts every row.
    """
    df = _p(spark, folder).select(PASSENGER_TARGET, "fare")
    binned = scaling.quantile_bin(df, "fare", 4, output="fare_bin")
    return binned.groupBy("fare_bin").agg(
        F.count(F.lit(1)).alias("n"),
        F.count(PASSENGER_TARGET).alias("n_labeled"),
        F.avg(PASSENGER_TARGET).alias("survival_rate"),
    )


FARE_BAND_SURVIVAL_PROFILE_SQL = """
WITH f AS (SELECT survived, CASE WHEN isnan(fare) THEN NULL ELSE fare END AS x FROM passenger_manifest),
e AS (SELECT list_distinct(quantile_cont(x, [0.25, 0.5, 0.75])) AS edges FROM f),
b AS (SELECT f.survived,
             CASE WHEN f.x IS NULL THEN NULL ELSE CAST(len(list_filter(e.edges, lambda v: f.x > v)) AS BIGINT) END
               AS fare_bin
      FROM f CROSS JOIN e)
SELECT fare_bin, count(*) AS n, count(survived) AS n_labeled, avg(survived) AS survival_rate
FROM b GROUP BY fare_bin
"""


QUANTILE_BIN_SQL = """
WITH f AS (SELECT passenger_id, CASE WHEN isnan(fare) THEN NULL ELSE fare END AS x FROM passenger_manifest),
e AS (SELECT list_distinct(quantile_cont(x, [0.25, 0.5, 0.75])) AS edges FROM f)
SELECT f.passenger_id,
       CASE WHEN f.x IS NULL THEN NULL ELSE CAST(len(list_filter(e.edges, lambda v: f.x > v)) AS BIGINT) END AS fare_bin
FROM f CROSS JOIN e
"""


# ---------------------------------------------------------------------------
# Labels, split and a fixed rule


def _is_female(c: str = "sex"):
    return F.lower(F.trim(F.col(c))).isin("female", "f")


def accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """How often 'a female passenger survives' is right among labeled rows."""
    df = _p(spark, folder).where(F.col(PASSENGER_TARGET).isNotNull())
    pred = F.coalesce(_is_female(), F.lit(False)).cast("long")
    return df.agg(
        F.count(F.lit(1)).alias("n"), F.count_if(pred == F.col(PASSENGER_TARGET)).cast("long").alias("n_correct")
    ).select("n", "n_correct", F.try_divide(F.col("n_correct").cast("double"), F.col("n")).alias("accuracy"))


ACCURACY_SQL = """
WITH p AS (SELECT survived,
                  CASE WHEN lower(trim(sex)) IN ('female', 'f') THEN 1 ELSE 0 END AS pred
           FROM passenger_manifest WHERE survived IS NOT NULL)
SELECT count(*) AS n, CAST(count(*) FILTER (WHERE pred = survived) AS BIGINT) AS n_correct,
       CASE WHEN count(*) = 0 THEN NULL
            ELSE CAST(count(*) FILTER (WHERE pred = survived) AS DOUBLE) / count(*) END AS accuracy
FROM p
"""


def train_test_split(spark: SparkSession, folder: str) -> DataFrame:
    """Training or test set per labeled passenger by a seeded hash of the key."""
    df = _p(spark, folder).where(F.col(PASSENGER_TARGET).isNotNull()).select(KEY).distinct()
    return df.select(KEY, hash_split_is_test(F.col(KEY), 17, 0.3).alias("is_test"))


TRAIN_TEST_SPLIT_SQL = """
SELECT DISTINCT passenger_id,
       CAST(('0x' || substr(md5('17:' || CAST(passenger_id AS VARCHAR)), 1, 8)) AS UBIGINT)
         < 0.3 * 4294967296 AS is_test
FROM passenger_manifest WHERE survived IS NOT NULL
"""


def age_fill_error(spark: SparkSession, folder: str) -> DataFrame:
    """How far medians by title miss known ages, against one median for all and finer groups."""
    title = S.extract_title("name")
    return fill_errors(
        distinct_passengers(_p(spark, folder)),
        "age",
        hash_split_is_test(F.col(KEY), 17, 0.3),
        {
            "all": F.lit("all"),
            "title": title,
            "title_pclass": F.concat(title, F.lit("/"), F.coalesce(F.col("pclass").cast("string"), F.lit(""))),
        },
    )


AGE_FILL_ERROR_SQL = r"""
WITH p AS (
  SELECT DISTINCT ON (passenger_id) age, pclass, nullif(regexp_extract(name, ' ([A-Za-z]+)\.', 1), '') AS title,
         CAST(('0x' || substr(md5('17:' || passenger_id), 1, 8)) AS UBIGINT) < 0.3 * 4294967296 AS hidden
  FROM passenger_manifest WHERE age IS NOT NULL AND NOT isnan(age)),
q AS (SELECT quantile_cont(age, 0.25) AS q1, quantile_cont(age, 0.75) AS q3 FROM p WHERE NOT hidden),
c AS (SELECT greatest(q1 - 1.5 * (q3 - q1), least(q3 + 1.5 * (q3 - q1), age)) AS age, pclass, title, hidden FROM p, q),
a AS (SELECT median(age) AS m FROM c WHERE NOT hidden),
t AS (SELECT title, median(age) AS m FROM c WHERE NOT hidden AND title IS NOT NULL GROUP BY title),
k AS (SELECT title, pclass, median(age) AS m FROM c WHERE NOT hidden AND title IS NOT NULL GROUP BY title, pclass),
g AS (SELECT c.age, a.m AS ma, t.m AS mt, k.m AS mk
      FROM c CROSS JOIN a LEFT JOIN t ON t.title = c.title
      LEFT JOIN k ON k.title = c.title AND k.pclass IS NOT DISTINCT FROM c.pclass WHERE hidden),
e AS (SELECT 'all' AS grouping, false AS fallback, abs(age - ma) AS error FROM g
      UNION ALL SELECT 'title', mt IS NULL, abs(age - coalesce(mt, ma)) FROM g
      UNION ALL SELECT 'title_pclass', mk IS NULL, abs(age - coalesce(mk, mt, ma)) FROM g)
SELECT grouping, count(*) AS n_hidden, count(*) FILTER (WHERE fallback) AS n_fallback,
       avg(error) AS mean_abs_error, median(error) AS median_abs_error
FROM e GROUP BY grouping
"""
