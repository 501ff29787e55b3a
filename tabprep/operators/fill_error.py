"""How well group medians guess missing values, measured by hiding values that are known."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, functions as F

from tabprep.operators.joins import salted_join
from tabprep.operators.outliers import capped, fit_fences
from tabprep.operators.profile import present_value
from tabprep.operators.quantiles import group_quantiles
from tabprep.session import reliable_checkpoint


def fill_errors(df: DataFrame, value: str, hidden: Column, groupings: Mapping[str, Column]) -> DataFrame:
    """``grouping``, ``n_hidden``, ``n_fallback``, ``mean_abs_error`` and ``median_abs_error``.

    Rows for which ``hidden`` holds are guessed from the others, the known rows, once
    with the medians of each grouping. ``groupings`` maps names to text keys, coarsest
    first. Where a row's key is null, or its group has no known row, the guess of the
    next coarser grouping counts (``n_fallback``). Rows without a value take no part.
    All values are first capped to the known ones' fences. Errors are null when there
    are no hidden or no known rows.
    """
    spark, names = df.sparkSession, list(groupings)
    rows = df.select(
        present_value(df, value).cast("double").alias("value"),
        hidden.alias("hidden"),
        *[groupings[g].cast("string").alias(f"group{i}") for i, g in enumerate(names)],
    ).where(F.col("value").isNotNull())
    fence = fit_fences(rows.where("not hidden"), ["value"])["value"]
    rows = reliable_checkpoint(rows.withColumn("value", capped(F.col("value"), *fence)))

    # The medians of all groupings come from one sort.
    keys = [F.concat(F.lit(f"{i}:"), F.col(f"group{i}")) for i in range(len(names))]
    known = rows.where("not hidden").select(F.explode(F.array(*keys)).alias("key"), "value")
    medians = reliable_checkpoint(
        group_quantiles(known, "value", [0.5], "key").select("key", F.col("q")[0].alias("median"), "n_rows")
    )
    guessed = rows.where("hidden")
    for i, key in enumerate(keys):
        of_grouping = medians.where(F.col("key").startswith(f"{i}:")).withColumnRenamed("median", f"own{i}")
        guessed = salted_join(guessed.withColumn("key", key), of_grouping, "key", "n_rows").drop("key", "n_rows")

    errors = reliable_checkpoint(
        guessed.select(
            "value",
            F.posexplode(
                F.array(
                    *[
                        F.struct(
                            F.col(f"own{i}").isNull().alias("fallback"),
                            F.coalesce(*[F.col(f"own{j}") for j in range(i, -1, -1)]).alias("guess"),
                        )
                        for i in range(len(names))
                    ]
                )
            ).alias("i", "g"),
        ).select("i", "g.fallback", F.abs(F.col("value") - F.col("g.guess")).alias("error"))
    )
    means = errors.groupBy("i").agg(
        F.count(F.lit(1)).alias("n_hidden"),
        F.count_if(F.col("fallback") & (F.col("i") > 0)).alias("n_fallback"),
        F.avg("error").alias("mean_abs_error"),
    )
    middle = group_quantiles(errors, "error", [0.5], "i").select("i", F.col("q")[0].alias("median_abs_error"))
    every = spark.createDataFrame(list(enumerate(names)), "i int, grouping string")
    return every.join(means, "i", "left").join(middle, "i", "left").select(
        "grouping",
        *[F.coalesce(n, F.lit(0)).alias(n) for n in ("n_hidden", "n_fallback")],
        "mean_abs_error",
        "median_abs_error",
    )
