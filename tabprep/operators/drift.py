"""Whether new rows look like the rows a model was fitted on, column by column."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F

from tabprep.operators.profile import ROLE_NUMERIC, column_roles, comparable_text, present_value
from tabprep.operators.quantiles import column_quantiles
from tabprep.operators.scaling import bin_index

# No class counts as rarer than this, so that an empty one keeps the index finite.
LEAST_SHARE = 0.0001


def drift_report(
    df: DataFrame, is_new: Column, exclude: Sequence[str] = (), key_cols: Sequence[str] = (), bins: int = 8
) -> DataFrame:
    """``column``, ``n_classes``, ``n_unseen`` and ``psi`` for every column but those in ``exclude``.

    Rows for which ``is_new`` holds are compared with the others, the fit rows. The
    values of a numeric column are put into ``bins`` classes cut at the quantiles of its
    fit rows; of other columns each value is a class; missing values are a class of
    their own. ``n_unseen`` counts new rows in classes without a fit row. ``psi``, the
    population stability index, is 0 for equal shares and null if either side is empty.

    Classes are counted in one pass over all columns, on every task before any shuffle.
    """
    columns = [c for c in df.columns if c not in exclude]
    roles = {r["column"]: r["role"] for r in column_roles(df, key_cols=key_cols).collect()}
    numeric = [c for c in columns if roles[c] == ROLE_NUMERIC]
    edges = {}
    if numeric:
        found = column_quantiles(df.where(~is_new), numeric, [i / bins for i in range(1, bins)])
        edges = {r["column"]: sorted(set(r["q"] or [])) for r in found.collect()}

    def value_class(c: str) -> Column:
        if c in edges:
            return bin_index(present_value(df, c), edges[c]).cast("string")
        return comparable_text(df, c)

    classes = (
        df.select(is_new.alias("__new"), *[value_class(c).alias(c) for c in columns])
        .unpivot(["__new"], [F.col(f"`{c}`") for c in columns], "column", "class")
        .groupBy("column", "class")
        .agg(F.count_if("__new").alias("new"), F.count_if(~F.col("__new")).alias("fit"))
    )
    # Every column counts the same rows, so any one of them gives the totals.
    n_new, n_fit = df.agg(F.count_if(is_new), F.count_if(~is_new)).first()

    def share(n: str, total: int) -> Column:
        return F.greatest(F.col(n) / F.lit(max(total, 1)), F.lit(LEAST_SHARE))

    new, fit = share("new", n_new), share("fit", n_fit)
    psi = F.sum((new - fit) * F.ln(new / fit)) if n_new and n_fit else F.lit(None).cast("double")
    counted = classes.groupBy("column").agg(
        F.count(F.lit(1)).alias("n_classes"),
        F.coalesce(F.sum(F.when(F.col("fit") == 0, F.col("new"))), F.lit(0)).alias("n_unseen"),
        psi.alias("psi"),
    )
    names = df.sparkSession.createDataFrame([(c,) for c in columns], "column string")
    return names.join(counted, "column", "left").select(
        "column", F.coalesce("n_classes", F.lit(0)).alias("n_classes"), F.coalesce("n_unseen", F.lit(0)).alias("n_unseen"), "psi"
    )
