"""Column expressions for parsing the HTML in store descriptions."""

import html
import json
from html.entities import html5

from pyspark.sql import Column
from pyspark.sql import functions as F

_HIDDEN_CONTENT = r"(?is)<!--.*?(?:-->|\z)|<(script|style)\b.*?(?:</\1\s*>|\z)"
# Inline elements, which style text without separating words.
_INLINE_TAG_NAMES = (
    "a|abbr|b|big|code|del|em|font|i|ins|mark|s|small|span|strike|strong|sub|sup|u|wbr"
)
# A quoted attribute value may contain ">", which otherwise ends the tag.
_ATTRIBUTES = r"""(?:[^<>=]++|=\s*+"[^"<]*+"|=\s*+'[^'<]*+'|=)*+"""
_INLINE_TAG = rf"(?i)</?(?:{_INLINE_TAG_NAMES})(?:[\s/]{_ATTRIBUTES})?>"
_OTHER_TAG = rf"<[/!]?[A-Za-z]{_ATTRIBUTES}>"
_LIST_ITEM = rf"(?is)<li(?:\s{_ATTRIBUTES})?>(.*?)(?=</?(?:li|ul|ol)[\s>]|\z)"

_NAMED_ENTITY = r"\A&([A-Za-z][A-Za-z0-9]*;)"
_DECIMAL_ENTITY = r"\A&#0*([0-9]{1,9});"
_HEX_ENTITY = r"\A&#[xX]0*([0-9A-Fa-f]{1,8});"

# Map lookups are linear scans, so put the short names, which are the most common, first.
_HTML5_ENTITIES_JSON = json.dumps(
    {name: html5[name] for name in sorted(html5, key=len) if name.endswith(";")}
)
# HTML interprets these numeric entities as Windows-1252 bytes rather than code points.
_CP1252_ENTITIES_JSON = json.dumps(
    {number: html.unescape(f"&#{number};") for number in range(128, 160)}
)


def html_to_text(markup: Column) -> Column:
    """Extract the visible text as one line. Line breaks and list items separate words; inline tags do not."""
    return _strip_tags(F.regexp_replace(markup, _HIDDEN_CONTENT, ""))


def extract_list_items(markup: Column) -> Column:
    """Extract the plain text of each non-empty list item, in order. Nested items are returned separately."""
    items = F.regexp_extract_all(
        F.regexp_replace(markup, _HIDDEN_CONTENT, ""), F.lit(_LIST_ITEM), 1
    )
    return F.array_remove(F.transform(items, _strip_tags), "")


def _strip_tags(markup: Column) -> Column:
    text = F.regexp_replace(F.regexp_replace(markup, _INLINE_TAG, ""), _OTHER_TAG, " ")
    decoded = F.array_join(
        F.transform(F.split(text, "(?=&)"), _decode_leading_entity), ""
    )
    return F.trim(F.regexp_replace(decoded, r"[\t\n\f\r\p{Z}]+", " "))


def _decode_leading_entity(part: Column) -> Column:
    decimal, hexadecimal = (
        F.regexp_extract(part, pattern, 1) for pattern in (_DECIMAL_ENTITY, _HEX_ENTITY)
    )
    code_point = F.coalesce(
        decimal.try_cast("bigint"), F.conv(hexadecimal, 16, 10).try_cast("bigint")
    )
    character = F.coalesce(
        _lookup_json_map(_CP1252_ENTITIES_JSON, code_point.cast("string")),
        F.when(
            ~code_point.between(1, 0x10FFFF) | code_point.between(0xD800, 0xDFFF), "�"
        ),
        F.decode(F.unhex(F.lpad(F.hex(code_point), 8, "0")), "UTF-32"),
        _lookup_json_map(
            _HTML5_ENTITIES_JSON, F.regexp_extract(part, _NAMED_ENTITY, 1)
        ),
    )
    decoded = F.concat(character, F.substr(part, F.instr(part, ";") + 1))
    return F.coalesce(F.when(part.startswith("&"), decoded), part)


def _lookup_json_map(map_json: str, key: Column) -> Column:
    return F.try_element_at(F.from_json(F.lit(map_json), "map<string, string>"), key)
