"""Column expressions: built-in Spark functions only, so they stay in generated code."""

from tabprep.functions.scalars import (
    age_band,
    age_sex_cross,
    alone_flag,
    char_count,
    extract_title,
    group_size,
    interaction,
    leading_code,
    prefix_token_count,
    presence_flag,
    word_count,
)
from tabprep.functions.stats import (
    erfc,
    hash_split_is_test,
    is_missing,
    nan_to_null,
    round_half_even,
    value_text,
)

__all__ = [
    "age_band",
    "age_sex_cross",
    "alone_flag",
    "char_count",
    "erfc",
    "extract_title",
    "group_size",
    "hash_split_is_test",
    "interaction",
    "is_missing",
    "leading_code",
    "nan_to_null",
    "prefix_token_count",
    "presence_flag",
    "round_half_even",
    "value_text",
    "word_count",
]
