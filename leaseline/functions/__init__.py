"""Column expressions used by the cleaning operators.

Each function maps Columns to a Column built from Spark's own functions, so it
stays inside whole-stage code generation and pushes no Python into the row path.
"""

from leaseline.functions.parsing import (
    dollar_amount,
    first_digit_run,
    text_to_count,
    text_to_double,
)
from leaseline.functions.text import missing, title_words, trim_spaces

__all__ = [
    "dollar_amount",
    "first_digit_run",
    "missing",
    "text_to_count",
    "text_to_double",
    "title_words",
    "trim_spaces",
]
