"""Column expressions shared by every job: all JVM-side, no Python UDFs."""

from normcraft.functions.numbers import NUMBER_PATTERN, is_junk_number, parse_number
from normcraft.functions.text import (
    WHITESPACE,
    clean_text,
    fold_type,
    is_padded,
    title_case,
    type_class,
)

__all__ = [
    "NUMBER_PATTERN",
    "WHITESPACE",
    "clean_text",
    "fold_type",
    "is_junk_number",
    "is_padded",
    "parse_number",
    "title_case",
    "type_class",
]
