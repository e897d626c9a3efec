"""Scalar column expressions: splitting text, parsing values, posting lists."""

from linecraft.functions.parse import (first_digit_run, integer_value, is_blank,
                                       record_fields, trim_padding)
from linecraft.functions.text import (base_name, cr_pieces, is_hidden_name, row_text,
                                      text_lines, words)

__all__ = [
    "base_name", "cr_pieces", "first_digit_run", "integer_value",
    "is_blank", "is_hidden_name",
    "record_fields",
    "row_text", "text_lines", "trim_padding", "words",
]
