"""Column helpers shared by the operators and plans."""

from keymend.functions.columns import (
    as_text,
    lookup_guard,
    null_pattern,
    row_key,
    unicode_lower,
    utc_month,
)

__all__ = ["as_text", "lookup_guard", "null_pattern", "row_key", "unicode_lower", "utc_month"]
