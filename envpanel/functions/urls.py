"""Link extraction from HTML text and RFC 3986 reference resolution, as column expressions.

One pattern reads markup from left to right, so that a comment inside a script,
or a tag inside a quoted value, is not taken for what it looks like. Tag and
attribute names match in any case; values may be double-, single- or unquoted.
Badly broken markup can still yield different links than a browser would see.
"""

from __future__ import annotations

import html as markup
import json
from html.entities import html5

from pyspark.sql import Column
from pyspark.sql import functions as F

_SCHEME = r"^([A-Za-z][A-Za-z0-9+.\-]*):"
_VALUE = r"""(?:"[^"]*+"|'[^']*+'|[^\s>]*+)"""
_ATTRIBUTE = rf"([^\s/>=]++)\s*+(?:=\s*+({_VALUE}))?+"
_ATTRIBUTES = rf"(?:[^\s/>=]++\s*+(?:=\s*+{_VALUE})?+|[\s/=]++)*+"
#: Comments, scripts, styles, anchor tags (the only group) and other tags.
_MARKUP = "(?is)" + "|".join([
    r"<!--.*?(?:-->|\z)",
    rf"<script(?=[\s/>]){_ATTRIBUTES}>.*?(?:</script\b|\z)",
    rf"<style(?=[\s/>]){_ATTRIBUTES}>.*?(?:</style\b|\z)",
    rf"(<a(?=[\s/>]){_ATTRIBUTES}>)",
    rf"</?[a-z]{_ATTRIBUTES}>",
])
#: A named reference may lack its semicolon unless a letter, a digit or ``=`` follows.
_REFERENCES = r"&(?:#\d++;?|#[xX][0-9A-Fa-f]++;?|[A-Za-z][A-Za-z0-9]*+(?:;|(?!=)))|[^&]++|&"


def _special_references() -> str:
    """JSON of all named character references, and of the numbers that HTML reads as Windows-1252."""
    named = {f"&{name}": text for name, text in html5.items()}
    return json.dumps(named | {ref: markup.unescape(ref) for ref in (f"&#{n};" for n in range(128, 160))})


def unescape_references(value: Column) -> Column:
    """Decode all character references, also those old ones that need no semicolon."""
    special = F.from_json(F.lit(_special_references()), "map<string,string>")

    def decoded(part: Column) -> Column:
        hexadecimal = F.conv(F.regexp_extract(part, "^&#[xX]([^;]+)", 1), 16, 10)
        number = F.when(part.rlike("^&#[xX]"), hexadecimal).otherwise(F.regexp_extract(part, r"^&#(\d+)", 1)).try_cast("long")
        valid = number.between(1, 0xD7FF) | number.between(0xE000, 0x10FFFF)
        letter = F.when(valid, F.decode(F.unhex(F.lpad(F.hex(number), 8, "0")), "UTF-32")).otherwise("\ufffd")
        known = F.try_element_at(special, F.when(number.isNull(), part).otherwise(F.concat(F.lit("&#"), number, F.lit(";"))))
        return F.when(part.rlike("^&."), F.coalesce(known, F.when(part.startswith("&#"), letter), part)).otherwise(part)

    parts = F.regexp_extract_all(value, F.lit(_REFERENCES), F.lit(0))
    return F.when(F.contains(value, F.lit("&")), F.array_join(F.transform(parts, decoded), "")).otherwise(value)


def _href(tag: Column) -> Column:
    """Value of the first ``href`` of an anchor tag as written, without its quotes; NULL if it has none."""
    attributes = F.substring(tag, 3, 2147483647)
    names = F.transform(F.regexp_extract_all(attributes, F.lit(_ATTRIBUTE), F.lit(1)), F.lower)
    values = F.regexp_extract_all(attributes, F.lit(_ATTRIBUTE), F.lit(2))
    value = F.nullif(F.get(values, F.array_position(names, F.lit("href")).cast("int") - 1), F.lit(""))
    return F.regexp_replace(value, r"""(?s)^(["'])(.*)\1$""", "$2")


def anchor_hrefs(html: Column) -> Column:
    """Array of decoded ``href`` values of ``<a>`` tags, in document order."""
    tags = F.filter(F.regexp_extract_all(html, F.lit(_MARKUP), F.lit(1)), lambda tag: tag != "")
    return F.transform(F.filter(F.transform(tags, _href), lambda value: value.isNotNull()), unescape_references)


def remove_dot_segments(path: Column) -> Column:
    """RFC 3986 section 5.2.4 on a path: '.' dropped, '..' removes the previous segment."""
    segs = F.split(path, "/")
    absolute = F.startswith(path, F.lit("/"))
    body = F.when(absolute, F.slice(segs, 2, F.greatest(F.size(segs) - 1, F.lit(0)))).otherwise(segs)

    def step(acc, s):
        pop = F.when(F.size(acc) > 0, F.slice(acc, 1, F.greatest(F.size(acc) - 1, F.lit(0)))).otherwise(acc)
        return F.when(s == "..", pop).when(s == ".", acc).otherwise(F.array_append(acc, s))

    kept = F.aggregate(body, F.array().cast("array<string>"), step)
    last = F.element_at(body, -1)
    kept = F.when(last.isin(".", ".."), F.array_append(kept, F.lit(""))).otherwise(kept)
    joined = F.array_join(kept, "/")
    return F.when(path == "", path).when(absolute, F.concat(F.lit("/"), joined)).otherwise(joined)


def resolve_reference(base: Column, ref: Column) -> Column:
    """Resolve ``ref`` against the absolute URL ``base`` (RFC 3986 section 5.2.2)."""
    b_scheme = F.regexp_extract(base, _SCHEME, 1)
    b_auth = F.regexp_extract(base, r"^[A-Za-z][A-Za-z0-9+.\-]*://([^/?#]*)", 1)
    b_path = F.regexp_extract(base, r"^[A-Za-z][A-Za-z0-9+.\-]*://[^/?#]*([^?#]*)", 1)
    b_query = F.regexp_extract(base, r"^[^?#]*(\?[^#]*)", 1)
    r_scheme = F.regexp_extract(ref, _SCHEME, 1)
    r_path = F.regexp_extract(ref, r"^([^?#]*)", 1)
    r_query = F.regexp_extract(ref, r"^[^?#]*(\?[^#]*)", 1)
    r_frag = F.regexp_extract(ref, r"(#.*)$", 1)
    tail = F.concat(r_query, r_frag)
    prefix = F.concat(b_scheme, F.lit("://"), b_auth)
    directory = F.regexp_extract(b_path, r"^(.*/)", 1)
    merged = F.when((b_auth != "") & (b_path == ""), F.concat(F.lit("/"), r_path)).otherwise(
        F.concat(directory, r_path)
    )
    net_auth = F.regexp_extract(ref, r"^//([^/?#]*)", 1)
    net_path = F.regexp_extract(ref, r"^//[^/?#]*([^?#]*)", 1)
    with_scheme_auth = F.regexp_extract(ref, r"^[A-Za-z][A-Za-z0-9+.\-]*:(//[^/?#]*)?", 0)
    with_scheme_path = F.regexp_extract(ref, r"^[A-Za-z][A-Za-z0-9+.\-]*:(//[^/?#]*)?([^?#]*)", 2)
    return (
        F.when(r_scheme != "", F.concat(with_scheme_auth, remove_dot_segments(with_scheme_path), tail))
        .when(F.startswith(ref, F.lit("//")), F.concat(b_scheme, F.lit("://"), net_auth, remove_dot_segments(net_path), tail))
        .when(r_path == "", F.concat(prefix, b_path, F.when(r_query != "", r_query).otherwise(b_query), r_frag))
        .when(F.startswith(r_path, F.lit("/")), F.concat(prefix, remove_dot_segments(r_path), tail))
        .otherwise(F.concat(prefix, remove_dot_segments(merged), tail))
    )


def url_file_name(url: Column) -> Column:
    """Text after the last '/' of the URL's path."""
    path = F.regexp_extract(url, r"^(?:[A-Za-z][A-Za-z0-9+.\-]*:)?(?://[^/?#]*)?([^?#]*)", 1)
    return F.substring_index(path, "/", -1)
