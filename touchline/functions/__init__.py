"""Column expressions: text cleaning, numeric-prefix casts and exact rounding."""
from touchline.functions.text import (
    blank_to_null,
    fold_ascii,
    has_open_paren,
    int_prefix,
    is_blank,
    mentions,
    not_blank,
    official_country,
    official_name,
    real_prefix,
    trim_spaces,
)

__all__ = [
    "blank_to_null",
    "fold_ascii",
    "has_open_paren",
    "int_prefix",
    "is_blank",
    "mentions",
    "not_blank",
    "official_country",
    "official_name",
    "real_prefix",
    "trim_spaces",
]
