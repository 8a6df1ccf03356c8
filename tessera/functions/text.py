"""Text helpers: symbol stripping and Unicode-aware lengths."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters kept by ``strip_symbols``: letters, numbers, underscore, Unicode space
# separators (including line and paragraph separators), the control characters
# U+0009-U+000D and U+001C-U+001F, U+0085, and the punctuation . , ? !
KEPT_CHARACTERS = r"\p{L}\p{N}_\p{Z}\x{09}-\x{0D}\x{1C}-\x{1F}\x{85}.,?!"
SYMBOL_PATTERN = f"[^{KEPT_CHARACTERS}]"


def strip_symbols(col: Column | str) -> Column:
    """Remove every character outside ``KEPT_CHARACTERS`` (emoji, marks, '#', '-', ...)."""
    return F.regexp_replace(_c(col), SYMBOL_PATTERN, "")


def code_points(col: Column | str) -> Column:
    """Length in Unicode code points (Spark counts characters, not bytes or units)."""
    return F.char_length(_c(col))


def utf16_units(col: Column | str) -> Column:
    """Length in UTF-16 code units: a code point above U+FFFF counts twice."""
    return (F.octet_length(F.encode(_c(col), "UTF-16BE")) / 2).cast("int")


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col
