"""Normalization of manually entered text."""

import unicodedata
from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    encode,
    isnull,
    length,
    lit,
    nullif,
    octet_length,
    regexp_replace,
    replace,
    rlike,
    translate,
    trim,
    try_validate_utf8,
    upper,
    when,
)

# Placeholders the source systems use for missing numeric values.
MISSING_VALUE_MARKERS = ("", "-")


@cache
def _build_accent_table() -> tuple[str, str]:
    """Return precomposed Unicode characters and their base characters as parallel strings for `F.translate`."""
    base_by_char = {}
    for char in filter(unicodedata.decomposition, map(chr, range(0x80, 0x20000))):
        base, *marks = unicodedata.normalize("NFD", char)
        if marks and all(unicodedata.category(m)[0] == "M" for m in marks):
            base_by_char[char] = base
    return "".join(base_by_char), "".join(base_by_char.values())


def _as_column(text: Column | str) -> Column:
    return col(text) if isinstance(text, str) else text


def fold(text: Column | str) -> Column:
    """Uppercase text and strip accents and combining marks, preserving spaces: "Ração" becomes "RACAO"."""
    # Most text is ASCII and nearly all the rest has no combining marks, so skip the slow steps where possible.
    has_no_marks = rlike(text, lit(r"^[\x00-\u02FF]*+\z"))
    without_marks = when(has_no_marks, _as_column(text)).otherwise(
        regexp_replace(text, r"\p{M}", "")
    )
    is_ascii = length(text) == octet_length(text)
    return upper(
        when(is_ascii, _as_column(text)).otherwise(
            translate(without_marks, *_build_accent_table())
        )
    )


def is_blank(text: Column | str) -> Column:
    """Check whether text is null, empty or all spaces."""
    return isnull(trim_to_null(text))


def is_missing(
    text: Column | str, marks: Sequence[str] = MISSING_VALUE_MARKERS
) -> Column:
    """Check whether text is null or equals a missing-value marker after trimming."""
    return coalesce(trim(text).isin(*marks), lit(True))


def trim_to_null(text: Column | str) -> Column:
    """Trim text, returning null if it is blank."""
    return nullif(trim(text), lit(""))


def trim_or_default(text: Column | str, default: str) -> Column:
    """Trim text, returning `default` if it is blank."""
    return coalesce(trim_to_null(text), lit(default))


def normalize_code(text: Column | str) -> Column:
    """Trim, uppercase and strip accents from a code or flag for comparison. Blank input yields an empty string.

    The result is never null because Spark pushes an IS NOT NULL filter down to the scan for nullable
    join keys, which would re-evaluate the whole expression for every row.
    """
    return fold(coalesce(trim(text), lit("")))


def clean_name(text: Column | str, to_remove: str) -> Column:
    """Remove the substring `to_remove`, trim, and collapse repeated spaces. Blank input yields an empty string."""
    name = trim(replace(coalesce(text, lit("")), lit(to_remove)))
    return when(name.contains("  "), regexp_replace(name, " +", " ")).otherwise(name)


def could_be_misdecoded(text: Column | str) -> Column:
    """Check for possible mojibake: all-Latin-1 text containing what looks like the start of a UTF-8 sequence."""
    return rlike(text, lit(r"^[\x00-\x7F]*+[\xC2-\xF4][\x80-\xBF][\x00-\xFF]*+\z"))


def repair_encoding(text: Column | str) -> Column:
    """Repair UTF-8 text that was incorrectly decoded as Latin-1. Return null for any other text."""
    raw_bytes = encode(when(could_be_misdecoded(text), _as_column(text)), "ISO-8859-1")
    return try_validate_utf8(raw_bytes.cast("string"))
