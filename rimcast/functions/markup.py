"""Extract HTML elements using non-backtracking regular expressions.

Tag matching is case-insensitive and end tags are optional. Nested tables and lists are not supported.
"""

import json
from html.entities import html5

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches everything between a tag name and its closing ">". Quoted attribute values may contain "<" or ">".
_ATTRIBUTES = r"""(?:[^<>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_TAG_NAME_END = r"(?=[\s/>])"

_COMMENT_OR_SCRIPT = (
    rf"(?is)<(?:!--.*?(?:-->|\z)|script{_TAG_NAME_END}.*?(?:</script\s*+>|\z))"
)
_ANY_TAG = rf"</?[A-Za-z]{_ATTRIBUTES}>"
_ENTITY_OR_TEXT = (
    r"&(?:#0*[0-9]{1,8}+|#[xX]0*[0-9A-Fa-f]{1,8}+|[A-Za-z0-9]++);?|&|[^&]++"
)

# Spark map lookups are linear scans, so put the most common entities first.
_NAMED_ENTITIES = (
    dict.fromkeys(("nbsp;", "amp;", "quot;", "apos;", "lt;", "gt;")) | html5
)

# Browsers read these numeric entities as Windows-1252 characters instead of control codes.
_CP1252_BYTES = bytes(range(0x80, 0xA0))


def strip_comments_and_scripts(markup: Column) -> Column:
    """Remove HTML comments and script elements."""
    return F.regexp_replace(markup, _COMMENT_OR_SCRIPT, "")


def count_elements(markup: Column, tag: str) -> Column:
    return F.regexp_count(markup, F.lit(f"(?i){_start_tag_pattern(tag)}"))


def extract_elements(markup: Column, tag: str) -> Column:
    """Extract each matching element, including its start tag. ``tag`` may list alternatives, such as ``th|td``."""
    return F.regexp_extract_all(markup, F.lit(_element_pattern(tag, tag)), 0)


def extract_first_element(markup: Column, tag: str) -> Column:
    """Return the markup of the first matching element, or an empty string if there is none."""
    return F.regexp_extract(markup, _element_pattern(tag, tag), 0)


def extract_first_href(markup: Column) -> Column:
    """Return the first ``a`` element's ``href``, or an empty string. Handles quoted and unquoted values."""
    href = r"\shref\s*+=\s*+"
    quoted = r""""[^"]*+"|'[^']*+'"""
    tag = F.regexp_extract(markup, f"(?i){_start_tag_pattern('a')}", 0)
    value = F.regexp_extract(
        tag,
        rf"(?i)^(?:(?!{href})(?:=\s*+(?:{quoted})|[^>]))*+{href}({quoted}|[^\s>]*+)",
        1,
    )
    return F.regexp_replace(value, r"""(?s)^(["'])(.*)\1\z""", "$2")


def strip_table_head(table: Column) -> Column:
    return F.regexp_replace(table, _element_pattern("thead", "thead|tbody|tfoot"), "")


def extract_plain_text(markup: Column) -> Column:
    """Strip tags, decode entities and normalize whitespace, including non-breaking spaces."""
    segments = F.regexp_extract_all(
        F.regexp_replace(markup, _ANY_TAG, ""), F.lit(_ENTITY_OR_TEXT), 0
    )
    return F.trim(
        F.regexp_replace(
            F.array_join(F.transform(segments, _decode_entity), ""), r"(?U)\s++", " "
        )
    )


def _decode_entity(piece: Column) -> Column:
    entity_map = F.from_json(F.lit(json.dumps(_NAMED_ENTITIES)), "map<string, string>")
    digits = F.regexp_extract(piece, "[0-9A-Fa-f]++", 0)
    code_point = (
        F.when(piece.ilike("&#x%"), F.conv(digits, 16, 10))
        .otherwise(digits)
        .cast("bigint")
    )
    return (
        F.when(~piece.startswith("&"), piece)
        .when(piece.startswith("&#"), _code_point_to_char(code_point))
        .otherwise(
            F.coalesce(F.try_element_at(entity_map, F.substr(piece, F.lit(2))), piece)
        )
    )


def _code_point_to_char(code_point: Column) -> Column:
    is_valid = code_point.between(1, 0x10FFFF) & ~code_point.between(0xD800, 0xDFFF)
    character = F.decode(
        F.unhex(F.lpad(F.hex(F.when(is_valid, code_point).otherwise(0xFFFD)), 8, "0")),
        "UTF-32",
    )
    return F.translate(
        character,
        _CP1252_BYTES.decode("latin-1"),
        _CP1252_BYTES.decode("cp1252", "replace"),
    )


def _start_tag_pattern(tag: str) -> str:
    return f"<(?:{tag}){_TAG_NAME_END}{_ATTRIBUTES}>"


def _element_pattern(tag: str, stop_tags: str) -> str:
    """Build a regex matching a start tag and its content, up to the next start or end tag in ``stop_tags``."""
    return f"(?i){_start_tag_pattern(tag)}(?:[^<]++|<(?!/?(?:{stop_tags}){_TAG_NAME_END}))*+"
