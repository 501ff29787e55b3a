"""Approximate distinct counts that still decide role thresholds exactly.

One pass of HyperLogLog++ sketches (``approx_count_distinct``) estimates
every column at once with no per-column shuffle of values. Columns whose
estimate is small enough to sit near a role threshold are then counted
exactly in a second pass over just those columns, which is cheap because
they have few values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import MapType

from tabprep.operators.profile import comparable_text, present_value

# Estimates at or below this are replaced by exact counts.
EXACT_BELOW = 64
RELATIVE_SD = 0.01


def approx_distinct_counts(
    df: DataFrame,
    table_name: str,
    exact_below: int = EXACT_BELOW,
    rsd: float = RELATIVE_SD,
) -> DataFrame:
    """(table_name, column, approx_distinct) for every comparable column.

    NaN counts as null; text is compared exactly. Small counts are exact.
    """
    cols = [f.name for f in df.schema.fields if not isinstance(f.dataType, MapType)]
    # One sketch per column as a grouped aggregate: a tight error needs
    # thousands of registers per sketch, too many to hold side by side in
    # one aggregation row for a wide table.
    long_form = df.select(*[comparable_text(df, c).alias(c) for c in cols]).unpivot(
        [], cols, "column", "value"
    )
    est = long_form.groupBy("column").agg(F.approx_count_distinct("value", rsd).alias("n")).collect()
    estimates = {c: 0 for c in cols}
    estimates.update({r["column"]: r["n"] for r in est})
    small = [c for c in cols if estimates[c] <= exact_below]
    if small:
        exact = df.agg(*[F.count_distinct(present_value(df, c)).alias(f"__e{i}") for i, c in enumerate(small)]).first()
        for i, c in enumerate(small):
            estimates[c] = exact[f"__e{i}"]
    rows = [(table_name, c, int(estimates[c])) for c in cols]
    return df.sparkSession.createDataFrame(rows, "table_name string, column string, approx_distinct bigint")
