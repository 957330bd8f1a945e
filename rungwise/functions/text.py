"""String expressions for names and URLs."""

from functools import cache

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    coalesce,
    get,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    split,
    str_to_map,
    substring_index,
    transform,
    when,
)

from rungwise.functions.columns import ColumnOrName, as_column


def extract_first_group(text: ColumnOrName, pattern: str) -> Column:
    """Extract group 1 (possibly empty) of the first match, or null if there is no match."""
    return get(regexp_extract_all(text, lit(pattern), 1), 0)


def casefold(text: ColumnOrName) -> Column:
    """Apply full Unicode case folding, so 'ß' matches 'SS'. ASCII text is just lowercased."""
    text = as_column(text)
    fold_map = str_to_map(lit(_special_casefold_chars()))
    folded_chars = transform(split(lower(text), ""), lambda c: coalesce(fold_map[c], c))
    is_ascii = octet_length(text) == length(text)
    return when(is_ascii, lower(text)).otherwise(array_join(folded_chars, ""))


@cache
def _special_casefold_chars() -> str:
    """Build the ``str_to_map`` input for lowercase characters that case folding changes.

    All such characters are in the Basic Multilingual Plane.
    """
    chars = map(chr, range(0x10000))
    return ",".join(
        f"{c}:{c.casefold()}" for c in chars if c.lower() == c != c.casefold()
    )


def last_path_segment(url: ColumnOrName) -> Column:
    """Extract the text after the last slash in a URL."""
    return substring_index(url, "/", -1)


def player_in_url(url: ColumnOrName) -> Column:
    """Extract the path segment after the last ``/player/``, or null if absent."""
    return extract_first_group(url, r"(?s)\A.*/player/([^/]*)")
