"""Column expressions shared by the operators."""
from tabwise.functions.missing import (
    MISSING_TOKENS,
    clean_value,
    is_missing_token,
    missing_flag,
    nan_to_null,
    null_tokens,
    quote,
)
from tabwise.functions.naming import (
    TARGET_KEYWORDS,
    TIMESTAMP_KEYWORDS,
    kind_of,
    type_name,
    unique_name,
)
from tabwise.functions.timestamps import as_timestamp, calendar_columns, parse_timestamp_text

__all__ = [
    "MISSING_TOKENS",
    "TARGET_KEYWORDS",
    "TIMESTAMP_KEYWORDS",
    "as_timestamp",
    "calendar_columns",
    "clean_value",
    "is_missing_token",
    "kind_of",
    "missing_flag",
    "nan_to_null",
    "null_tokens",
    "parse_timestamp_text",
    "quote",
    "type_name",
    "unique_name",
]
