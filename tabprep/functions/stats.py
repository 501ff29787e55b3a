"""Null handling, rounding, hashing and the normal tail as Column expressions."""

from __future__ import annotations

from pyspark.sql import Column, functions as F
from pyspark.sql.types import DataType, DoubleType, FloatType

# Two-sided normal tail: p = erfc(|z| / sqrt(2)); Spark ships commons-math3.
_ERF_CLASS = "org.apache.commons.math3.special.Erf"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_float_type(dtype: DataType) -> bool:
    return isinstance(dtype, (DoubleType, FloatType))


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes null; every other value, null included, passes through."""
    c = _col(c)
    return F.when(~F.isnan(c), c)


def is_missing(c: Column | str, dtype: DataType | None = None) -> Column:
    """True for null, and for NaN when the column is floating point. Never null."""
    c = _col(c)
    if dtype is not None and is_float_type(dtype):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def round_half_even(c: Column | str, places: int = 2) -> Column:
    """Round the double value itself, halves to even: 0.125 -> 0.12, 0.575 -> 0.57.

    ``bround`` rounds the decimal expansion instead, so it gives 0.58 for 0.575.
    """
    scale = float(10**places)
    return F.rint(_col(c) * F.lit(scale)) / F.lit(scale)


def erfc(c: Column | str) -> Column:
    """Complementary error function; null in, null out."""
    c = _col(c)
    return F.when(
        c.isNotNull(),
        F.reflect(F.lit(_ERF_CLASS), F.lit("erfc"), c.cast("double")).cast("double"),
    )


def two_sided_normal_p(z: Column | str) -> Column:
    """P(|Z| >= |z|) for a standard normal Z."""
    return erfc(F.abs(_col(z)) / F.lit(2.0**0.5))


def _hash_bucket(key: Column | str, seed: int) -> Column:
    """The first 8 hex digits of md5('<seed>:<key>') as an unsigned 32-bit number."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), _col(key).cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("long")


def hash_fold(key: Column | str, folds: int, seed: int = 17) -> Column:
    """The fold, from 0, of a key: the same for all copies of it, whatever the row order."""
    return _hash_bucket(key, seed) % folds


def hash_split_is_test(key: Column | str, seed: int = 17, test_size: float = 0.3) -> Column:
    """Seeded, partition-independent split on a key.

    A row is a test row when the first 8 hex digits of md5('<seed>:<key>'),
    read as an unsigned 32-bit number, are below ``test_size * 2**32``. Copies of
    a key always land together, whatever the row order or partitioning.
    """
    return _hash_bucket(key, seed).cast("double") < F.lit(float(test_size) * 2.0**32)


def value_text(c: Column | str) -> Column:
    """A value as report text: strings unchanged, integers in plain decimal."""
    return _col(c).cast("string")
