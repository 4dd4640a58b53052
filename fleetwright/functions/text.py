"""String cleaning and strict parsing into typed values."""

from __future__ import annotations

from collections.abc import Iterable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetwright.functions.arithmetic import any_of

# Word separators found in manually entered names: space, non-breaking space and underscore.
NAME_SEPARATORS = " \N{NO-BREAK SPACE}_"

MAX_FOLDER_NAME_LENGTH = 64


def contains_any(text: Column, substrings: Iterable[str]) -> Column:
    return any_of(text.contains(substring) for substring in substrings)


def anchor_pattern(pattern: str) -> str:
    """Anchor a regular expression at both ends. Unlike ``$``, this does not allow a trailing newline."""
    return rf"\A(?:{pattern})\z"


def normalize_name(name: Column) -> Column:
    """Remove word separators and lowercase ASCII letters."""
    return F.translate(name, ascii_uppercase + NAME_SEPARATORS, ascii_lowercase)


def trim_and_lower(text: Column) -> Column:
    """Trim surrounding spaces and lowercase ASCII letters."""
    return F.translate(F.trim(text), ascii_uppercase, ascii_lowercase)


def null_if_blank(value: Column) -> Column:
    """Replace empty or space-only strings with null, leaving other values unchanged."""
    return F.when(F.trim(value) != "", value)


def parse_cell(value: Column, pattern: str, data_type: str) -> Column:
    """Cast the trimmed value to ``data_type`` if it fully matches ``pattern``; otherwise return null."""
    trimmed = F.trim(value)
    return F.when(trimmed.rlike(anchor_pattern(pattern)), trimmed.try_cast(data_type))


def sanitize_folder_name(name: Column) -> Column:
    """Return the name unchanged if it is filesystem-safe, otherwise a slug suffixed with the name's MD5 hash."""
    slug = F.substring(
        F.regexp_replace(F.lower(name), "[^a-z0-9]+", "_"), 1, MAX_FOLDER_NAME_LENGTH
    )
    return F.when((name == slug) & (name != ""), name).otherwise(
        F.concat_ws("-", slug, F.md5(name))
    )
