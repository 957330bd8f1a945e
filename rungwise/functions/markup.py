"""Reading one attribute out of an HTML page, inside the JVM."""

import html
import json
from functools import cache
from html.entities import html5

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    conv,
    decode,
    format_string,
    from_json,
    get,
    length,
    lit,
    regexp_extract_all,
    regexp_substr,
    replace,
    split,
    substr,
    transform,
    unhex,
    when,
)

from rungwise.functions.columns import ColumnOrName, as_column
from rungwise.functions.text import extract_first_group

# HTML syntax. Every loop over a group is possessive: Java then needs no stack for it, however many
# attributes broken quoting makes of a page, and scans a long or cut-off attribute only once.
_VALUE = r"""(?:"[^"]*+"|'[^']*+'|(?!["'])[^\s>]*+)"""
_ATTRIBUTE = rf"[\s/]*+[^\s/>=]++(?:\s*+=\s*+{_VALUE})?+"
_START_TAG = rf"<[a-zA-Z][^\s/>]*+((?:{_ATTRIBUTE})*+)[\s/]*+>"
_COMMENT = r"<!--.*?(?:-->|\z)"
# The content of these elements is text, whatever it looks like.
_RAW_TEXT = (
    rf"<((?i:script|style))(?=[\s/>])(?:{_ATTRIBUTE})*+.*?(?:</(?i:\2)[\s/>]|\z)"
)
# Captures a start tag's attributes, and passes over the tag or over a whole element of raw text.
_ELEMENT = rf"(?={_START_TAG})(?:{_RAW_TEXT}|<[^\s/>]++\1)"

# References to quote marks. They make up nearly all references in embedded JSON.
_QUOTE_ENTITIES = {"&quot;": '"', "&#34;": '"', "&#x22;": '"', "&apos;": "'"}

# Numbers below this may stand for another character than their own, or for none.
_FIRST_PLAIN_CODE_POINT = 0xA0
_REPLACEMENT_CHAR = "\N{REPLACEMENT CHARACTER}"


def extract_element_attribute(
    html_text: ColumnOrName, element_id: str, name: str
) -> Column:
    """An attribute of the first element with the given id, still encoded; null if absent.

    Comments and the content of scripts and styles hold no elements.
    """
    tags = regexp_extract_all(html_text, lit(f"(?s){_COMMENT}|{_ELEMENT}"), 1)
    element = get(
        F.filter(tags, lambda tag: _extract_attribute(tag, "id") == element_id), 0
    )
    return _extract_attribute(element, name)


def _extract_attribute(attributes: Column, name: str) -> Column:
    named = rf"[\s/]*+(?i:\Q{name}\E)(?![^\s/=])"
    unquoted = r"""["']?+((?<=")[^"]*+|(?<=')[^']*+|\S*+)"""
    return extract_first_group(
        attributes, rf"\A(?:(?!{named}){_ATTRIBUTE})*+{named}\s*+=\s*+{unquoted}"
    )


def decode_references(text: ColumnOrName) -> Column:
    """Decode the character references of HTML5 once: ``&amp;quot;`` gives ``&quot;``.

    Quote marks are replaced first, which is much faster than the general way and cannot form a new
    reference.
    """
    text = as_column(text)
    for reference, mark in _QUOTE_ENTITIES.items():
        text = replace(text, lit(reference), lit(mark))

    def decoded(part: Column, place: Column) -> Column:
        return when(place == 0, part).otherwise(_decode_entity(part))

    return array_join(transform(split(text, "&"), decoded), "")


def _decode_entity(text: Column) -> Column:
    meanings = from_json(lit(_entity_map_json()), "map<string,string>")

    def replaced(pattern: str, meaning: Column | None = None) -> Column:
        reference = regexp_substr(text, lit(rf"\A(?:{pattern})"))
        meaning = meanings[reference] if meaning is None else meaning
        return concat(meaning, substr(text, length(reference) + 1))

    number = coalesce(
        conv(
            extract_first_group(text, r"\A#[xX]0*(\p{XDigit}{1,6}+)(?!\p{XDigit})"),
            16,
            10,
        ),
        extract_first_group(text, r"\A#([0-9]+)"),
    ).try_cast("int")
    is_character = number.between(_FIRST_PLAIN_CODE_POINT, 0x10FFFF) & ~number.between(
        0xD800, 0xDFFF
    )
    character = decode(unhex(format_string("0000FEFF%08X", number)), "UTF-32")
    irregular = coalesce(meanings[concat(lit("#"), number)], lit(_REPLACEMENT_CHAR))
    numbered = when(is_character, character).otherwise(irregular)
    return coalesce(
        replaced(r"#(?:[0-9]+|[xX]\p{XDigit}+);?", numbered),
        replaced("[A-Za-z0-9]++;"),
        replaced("|".join(name for name in html5 if not name.endswith(";"))),
        concat(lit("&"), text),
    )


@cache
def _entity_map_json() -> str:
    irregular = {
        f"#{n}": html.unescape(f"&#{n};") for n in range(_FIRST_PLAIN_CODE_POINT)
    }
    return json.dumps(irregular | html5)
