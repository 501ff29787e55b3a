"""Row-level features derived from one or two columns.

Each function maps Columns to a Column with built-in expressions, so a whole
set of features compiles into one projection with no Python in the hot path.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, functions as F

from tabprep.functions.stats import _col, nan_to_null

# Python's str.split() white space: Unicode space separators, tab, line feed,
# vertical tab, form feed, carriage return, U+001C-U+001F, U+0085 and the line
# and paragraph separators. Java's \s alone matches only six of these.
WHITESPACE_RUN = "[\\p{Zs}\\t\\n\\x0B\\f\\r\\x1C-\\x1F\\x85\\u2028\\u2029]+"

# A title: ASCII letters right after a space and right before a full stop.
TITLE_PATTERN = " ([A-Za-z]+)\\."

# Age band edges and labels: young below 18, mature from 18 to below 56, senior from 56.
AGE_BAND_EDGES = (18.0, 56.0)
AGE_BAND_LABELS = ("young", "mature", "senior")

# Sex values that form an age-sex cross; every other spelling gives null.
CROSS_SEX_LEVELS = ("male", "female")


def presence_flag(c: Column | str) -> Column:
    """1 when the value is present (an empty string counts), else 0."""
    return _col(c).isNotNull().cast("long")


def char_count(c: Column | str) -> Column:
    """Length in Unicode code points, spaces and punctuation included."""
    return F.length(_col(c)).cast("long")


def word_count(c: Column | str) -> Column:
    """Pieces after splitting on every single space: spaces + 1; null text gives 1."""
    c = _col(c)
    spaces = F.length(c) - F.length(F.replace(c, F.lit(" "), F.lit("")))
    return F.coalesce(spaces + F.lit(1), F.lit(1)).cast("long")


def prefix_token_count(c: Column | str, prefix: str = "Dr.") -> Column:
    """Number of white-space separated tokens starting with ``prefix`` (case-sensitive)."""
    tokens = F.split(_col(c), WHITESPACE_RUN)
    return F.array_size(F.filter(tokens, lambda t: t.startswith(prefix))).cast("long")


def extract_title(c: Column | str, pattern: str = TITLE_PATTERN) -> Column:
    """First capture of ``pattern`` in the text; null when it does not match."""
    return F.nullif(F.regexp_extract(_col(c), pattern, 1), F.lit(""))


def group_size(*counts: Column | str) -> Column:
    """Sum of the count columns plus one (the person); null propagates."""
    total = F.lit(1)
    for c in counts:
        total = total + _col(c)
    return total.cast("long")


def interaction(a: Column | str, b: Column | str) -> Column:
    """Product of two measures as a double; NaN and null give null."""
    return (nan_to_null(_col(a).cast("double")) * _col(b).cast("double")).cast("double")


def alone_flag(*counts: Column | str) -> Column:
    """'NO' when the companions add up to more than 0, 'YES' at 0, null when unknown."""
    total = _col(counts[0])
    for c in counts[1:]:
        total = total + _col(c)
    return F.when(total > 0, F.lit("NO")).when(total == 0, F.lit("YES"))


def band(
    c: Column | str,
    edges: Sequence[float] = AGE_BAND_EDGES,
    labels: Sequence[str] = AGE_BAND_LABELS,
) -> Column:
    """Label of the half-open interval [edge_i, edge_i+1) holding the value; NaN gives null."""
    if len(labels) != len(edges) + 1:
        raise ValueError("band needs one more label than edges")
    x = nan_to_null(_col(c).cast("double"))
    expr = F.when(x < F.lit(float(edges[0])), F.lit(labels[0]))
    for edge, label in zip(edges[1:], labels[1:-1]):
        expr = expr.when(x < F.lit(float(edge)), F.lit(label))
    return expr.when(x >= F.lit(float(edges[-1])), F.lit(labels[-1]))


def age_band(age: Column | str) -> Column:
    """young below 18, mature in [18, 56), senior from 56; missing age gives null."""
    return band(age)


def age_sex_cross(age: Column | str, sex: Column | str) -> Column:
    """Age band followed directly by sex, for the exact sex values male and female."""
    b = age_band(age)
    s = _col(sex)
    return F.when(b.isNotNull() & s.isin(*CROSS_SEX_LEVELS), F.concat(b, s))


def leading_code(c: Column | str) -> Column:
    """The first character when it is an ASCII letter (a deck from a cabin code), else null."""
    return F.nullif(F.regexp_extract(_col(c), "^([A-Za-z])", 1), F.lit(""))
