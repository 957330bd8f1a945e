"""Expressions for parsing Portable Game Notation (PGN): tag lines, a blank line, then movetext."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    arrays_zip,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    translate,
)

from rungwise.functions.columns import ColumnOrName
from rungwise.functions.text import extract_first_group

OPENINGS_URL = "https://www.ladder.example/openings/"

# The (?d) flag (UNIX_LINES) makes line feed the only line terminator.
_TAG_LINE = r'(?dm)^\[([A-Za-z0-9]+) "(.*)"\]'
_MOVE_NUMBER_OR_SCORE = r"[0-9]+\.+|1-0|0-1|1/2-1/2|\*"
_MOVE = rf"(?U)(?<!\S)(?!(?:{_MOVE_NUMBER_OR_SCORE})(?!\S))\S+"


def opening_code(pgn: ColumnOrName) -> Column:
    """Extract the first ECO tag's value, up to the last closing delimiter on its line."""
    return extract_first_group(pgn, r'(?d)\[ECO "(.*)"\]')


def opening_name(pgn: ColumnOrName, openings_url: str = OPENINGS_URL) -> Column:
    """Extract the full opening name from the first ECOUrl tag starting with ``openings_url``."""
    return translate(
        extract_first_group(pgn, rf'(?d)\[ECOUrl "\Q{openings_url}\E(.*)"\]'), "-", " "
    )


def parse_tags(pgn: ColumnOrName) -> Column:
    """Parse the tag lines into an ordered array of (``tag``, ``value``) structs."""
    return arrays_zip(
        regexp_extract_all(pgn, lit(_TAG_LINE), 1).alias("tag"),
        regexp_extract_all(pgn, lit(_TAG_LINE), 2).alias("value"),
    )


def moves(pgn: ColumnOrName) -> Column:
    """Extract the moves in order, excluding move numbers, comments and the result.

    Returns null if the PGN has no blank line.
    """
    movetext = extract_first_group(replace(pgn, lit("\r")), r"(?s)(?:\A|\n)\n(.*)")
    return regexp_extract_all(
        regexp_replace(movetext, r"\{[^}]*\}", " "), lit(_MOVE), 0
    )
