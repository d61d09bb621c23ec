"""Normalization of inconsistently entered names, categories and ids."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F


def empty_to_null(text: Column) -> Column:
    """Replace an empty string with null."""
    return F.nullif(text, F.lit(""))


def first_word(name: Column) -> Column:
    """Return the first token delimited by Unicode whitespace, or null if there is none."""
    return empty_to_null(F.regexp_extract(name, r"(?U)[^\s\x1c-\x1f]+", 0))


def comparable_name(name: Column) -> Column:
    """Lowercase ASCII letters, then collapse and trim whitespace. Return null if blank."""
    lowercased = F.translate(name, string.ascii_uppercase, string.ascii_lowercase)
    return empty_to_null(F.trim(F.regexp_replace(lowercased, r"[ \t\r\n]+", " ")))


def normalize_category(category: Column) -> Column:
    """Trim and lowercase a category."""
    return F.lower(F.trim(category))


def normalize_id(identifier: Column) -> Column:
    """Trim and uppercase an id."""
    return F.upper(F.trim(identifier))
