"""String cleaning and normalization for labels, names and titles."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelflife.policy import NO_AGENCY


def is_blank(text: Column) -> Column:
    """Return whether the text is null, empty or only spaces."""
    return text.isNull() | (F.trim(text) == "")


def agency_label(name: Column) -> Column:
    """Return the agency name, or `NO_AGENCY` if it is null or empty. Whitespace-only names are preserved."""
    return F.when(name != "", name).otherwise(NO_AGENCY)


def replace_values(text: Column, replacements: Mapping[str, str]) -> Column:
    """Replace values that exactly match a key in `replacements`, leaving others unchanged."""
    return F.coalesce(
        *(F.when(text == old, new) for old, new in replacements.items()), text
    )


def strip_white_space(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace, including tabs and non-breaking spaces."""
    return F.regexp_replace(text, r"(?U)\A\s++|(?<!\s)\s++\z", "")


def normalize_name(name: Column) -> Column:
    """Build a match key by trimming, collapsing repeated spaces and lowercasing."""
    return F.lower(F.regexp_replace(F.trim(name), " +", " "))


def tokenize_title(title: Column) -> Column:
    """Return a title's distinct alphanumeric tokens, lowercased and sorted."""
    tokens = F.regexp_extract_all(F.lower(title), F.lit(r"[\p{L}\p{N}]+"), 0)
    return F.sort_array(F.array_distinct(tokens))


def format_yes_no(flag: Column) -> Column:
    """Format a boolean as "Yes" or "No", preserving nulls."""
    return F.when(flag, "Yes").when(~flag, "No")
