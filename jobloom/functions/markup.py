"""Extract links, JSON-LD scripts and plain text from HTML.

The patterns scan a page from the start and skip comments, scripts, styles and quoted attribute values,
so markup inside them is never matched as an element. All quantifiers are possessive, so pages of any length are
scanned without backtracking or recursion.
"""

from __future__ import annotations

import json
from html.entities import html5, name2codepoint

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    conv,
    decode,
    from_json,
    lit,
    lpad,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    substring,
    transform,
    try_element_at,
    unhex,
    when,
)

from jobloom.functions.text import collapse_spaces

# Match an attribute (double-quoted, single-quoted, unquoted or no value), the rest of a tag, and a possibly unclosed comment.
_ATTRIBUTE = (
    r"""[\s/]*+[^\s/>][^\s/>=]*+(?:\s*+=\s*+(?:"[^"]*+"|'[^']*+'|[^\s>]*+))?+"""
)
_TAG_END = rf"(?:{_ATTRIBUTE})*+[\s/]*+(?:>|\z)"
_COMMENT = r"<!(?=--)(?:[^-]++|-(?!->))*+(?:-->)?+"


def _raw_text_pattern(element: str) -> str:
    """Build a regex matching raw text up to the element's closing tag or the end of the page."""
    return rf"(?:[^<]++|<(?!/(?i:{element})[\s/>]))*+"


def _attribute_prefix_pattern(element: str, attribute: str) -> str:
    """Build a regex matching an opening tag up to the value of the first occurrence of ``attribute``."""
    name_pattern = rf"[\s/]*+(?i:{attribute})"
    return rf"<(?i:{element})(?=[\s/])(?:(?!{name_pattern}[\s/>=]){_ATTRIBUTE})*+{name_pattern}\s*+=\s*+"


def _next_element_pattern(tag_pattern: str) -> str:
    """Build a regex that advances from the end of the previous match to the next tag matching ``tag_pattern``."""
    raw_text = "|".join(
        rf"<(?i:{name})(?=[\s/>]){_TAG_END}{_raw_text_pattern(name)}"
        for name in ("script", "style")
    )
    return rf"\G(?:[^<]++|</|(?!{tag_pattern})(?:{_COMMENT}|{raw_text}|<[A-Za-z][^\s/>]*+{_TAG_END}|<))*+"


# Match the next anchor and capture its href without the quotes.
_ANCHOR = _attribute_prefix_pattern("a", "href")
_HREF = rf"""{_next_element_pattern(_ANCHOR)}{_ANCHOR}["']?+((?<=")[^"]*+|(?<=')[^']*+|[^\s>]*+)["']?+{_TAG_END}"""

# Match the next JSON-LD script and capture its content. These are usually in the head, so a cheap lookahead
# avoids parsing the body after the last one.
_JSON_LD = _attribute_prefix_pattern(
    "script", "type"
) + r"""(?:"{0}"|'{0}'|{0}(?=[\s>]))""".format(r"application/ld\+json")
_JSON_LOOKAHEAD = r"\G(?=(?:[^+]++|\+(?!json))*+\+)"
_JSON_LD_BLOCK = rf"{_JSON_LOOKAHEAD}{_next_element_pattern(_JSON_LD)}{_JSON_LD}{_TAG_END}({_raw_text_pattern('script')})"

# Spark map lookups are linear scans, so put the more common HTML 4 entities first.
_NAMED_REFERENCES = {
    f"&{name}": html5[name]
    for name in sorted(html5, key=lambda n: (n[:-1] not in name2codepoint, len(n)))
}
# Legacy entities that do not require a semicolon, longest first.
_BARE_REFERENCE = "^&(?:{})".format(
    "|".join(sorted((n for n in html5 if n[-1] != ";"), key=len, reverse=True))
)

# HTML decodes numeric references 128-159 as Windows-1252 and replaces invalid code points.
_WINDOWS_1252 = "".join(
    bytes([code]).decode("cp1252", "ignore") or chr(code) for code in range(0x80, 0xA0)
)
_REPLACEMENT_CHAR = "\N{REPLACEMENT CHARACTER}"


def anchor_hrefs(html: Column | str) -> Column:
    """Extract the ``href`` of every anchor in document order, with character references decoded."""
    hrefs = regexp_extract_all(html, lit(_HREF), 1)
    return transform(
        hrefs,
        lambda href: when(
            href.contains("&"), decode_references(href, in_attribute=True)
        ).otherwise(href),
    )


def json_ld_blocks(html: Column | str) -> Column:
    """The content of every ``application/ld+json`` script in page order."""
    return regexp_extract_all(html, lit(_JSON_LD_BLOCK), 1)


def plain_text(html: Column | str) -> Column:
    """Replace tags with spaces, decode character references once, then collapse whitespace."""
    return collapse_spaces(decode_references(regexp_replace(html, "<[^>]++>", " ")))


def decode_references(text: Column, in_attribute: bool = False) -> Column:
    """Decode named and numeric character references per HTML5, leaving unknown references unchanged.

    Legacy entities such as ``&copy`` do not require a semicolon. In text they also match as a prefix of a longer word.
    In attributes they are not decoded as a prefix or before ``=``, which keeps query strings intact.
    """
    entity_map = from_json(lit(json.dumps(_NAMED_REFERENCES)), "map<string,string>")

    def decode_legacy_prefix(token: Column) -> Column:
        reference = regexp_extract(token, _BARE_REFERENCE, 0)
        return concat(
            try_element_at(entity_map, reference),
            regexp_replace(token, _BARE_REFERENCE, ""),
        )

    def decode_token(token: Column) -> Column:
        fallbacks = [token] if in_attribute else [decode_legacy_prefix(token), token]
        return (
            when(~token.startswith("&"), token)
            .when(token.startswith("&#"), _decode_numeric_reference(token))
            .otherwise(coalesce(try_element_at(entity_map, token), *fallbacks))
        )

    terminator = "[;=]" if in_attribute else ";"
    tokens = regexp_extract_all(
        text,
        lit(rf"[^&]++|&#(?:\d++|[xX]\p{{XDigit}}++);?|&\p{{Alnum}}*+{terminator}?"),
        0,
    )
    return array_join(transform(tokens, decode_token), "")


def _decode_numeric_reference(reference: Column) -> Column:
    decimal = regexp_extract(reference, r"^&#0*(\d{1,7});?$", 1)
    hexadecimal = conv(
        regexp_extract(reference, r"^&#[xX]0*(\p{XDigit}{1,6});?$", 1), 16, 10
    )
    code_point = coalesce(decimal.try_cast("int"), hexadecimal.try_cast("int"))
    utf32 = unhex(concat(lit("0000FEFF"), lpad(F.hex(code_point), 8, "0")))
    return (
        when(
            code_point.between(0x80, 0x9F),
            substring(lit(_WINDOWS_1252), code_point - 0x7F, 1),
        )
        .when(
            code_point.between(1, 0xD7FF) | code_point.between(0xE000, 0x10FFFF),
            decode(utf32, "UTF-32"),
        )
        .otherwise(_REPLACEMENT_CHAR)
    )
