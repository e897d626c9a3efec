"""Column expressions for reading lines and splitting them into words.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation and never move rows through Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word is a maximal run of characters other than these five separators:
# space, tab, line feed, carriage return and form feed. Nothing else splits a
# word; the no-break space U+00A0 in particular belongs to the word.
WORD_SEPARATORS = r"[ \t\n\r\f]+"

# Line breaks inside a stored text: CRLF, a lone CR or a lone LF.
LINE_BREAKS = r"\r\n|\r|\n"

BYTE_ORDER_MARK = "\ufeff"
CR = "\r"


def words(line: Column) -> Column:
    """Array of the words of ``line``, in order; empty for blank or null lines."""
    return F.array_remove(F.split(F.coalesce(line, F.lit("")), WORD_SEPARATORS, -1), "")


def text_lines(text: Column) -> Column:
    """Array of the lines of a stored text, empty pieces and a trailing one kept.

    A null text gives null, so that exploding it yields no rows.
    """
    return F.split(text, LINE_BREAKS, -1)


def drop_leading_bom(text: Column, first_row: Column) -> Column:
    """Remove one leading U+FEFF where ``first_row`` is true."""
    return F.when(first_row & text.startswith(BYTE_ORDER_MARK),
                  text.substr(F.lit(2), F.length(text))).otherwise(text)


def drop_trailing_cr(text: Column) -> Column:
    """Remove exactly one carriage return at the end of ``text``."""
    return F.when(text.endswith(CR), text.substr(F.lit(1), F.length(text) - 1)).otherwise(text)


def row_text(line: Column, first_row: Column) -> Column:
    """The text of one delivered line row, ready to be split at inner CRs.

    A null row reads as empty, the file's first row loses a byte-order mark
    and every row loses one trailing CR left over from a CRLF line ending.
    """
    return drop_trailing_cr(drop_leading_bom(F.coalesce(line, F.lit("")), first_row))


def cr_pieces(text: Column) -> Column:
    """Split a row's text at every remaining CR; a row without CR is one piece."""
    return F.split(text, CR, -1)


def base_name(path: Column) -> Column:
    """The last component of a slash-separated path."""
    return F.regexp_extract(path, r"([^/]*)\z", 1)


def is_hidden_name(name: Column) -> Column:
    """True for file names a folder reader skips: those starting with '_' or '.'."""
    return name.startswith("_") | name.startswith(".")
