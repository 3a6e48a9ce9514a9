"""Text column functions: markup stripping, entity decoding, cleaning and trimming.

All functions build JVM-side expressions (regexp_replace, translate, split and
higher-order array functions) so they stay inside whole-stage code generation.
"""

from __future__ import annotations

import html
import html.entities
import json
from functools import lru_cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from harvestry.functions.sql import sql_ident, sql_string

# Characters that the cleaner turns into spaces, in this order:
# ( ) ; : , [ ] / { } < > ? ! .
CLEAN_PUNCTUATION = "();:,[]/{}<>?!."

# Unicode white space as Python's str.isspace() sees it: Java's White_Space
# property (the (?U) flag) plus the information separators U+001C..U+001F.
WHITESPACE_CLASS = r"[\s\x{1c}-\x{1f}]"
# The same characters spelled out: tab, line feed, vertical tab, form feed, carriage
# return, U+001C..U+001F, space, U+0085, no-break space, U+1680, U+2000..U+200A,
# line and paragraph separators, U+202F, U+205F and U+3000.
WHITESPACE_CHARS = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)

def _code_points(chars: str) -> str:
    return "".join(rf"\x{{{ord(c):x}}}" for c in chars)


# A run of punctuation and white space. Letters beyond Latin-1 fail at the range test and are not compared with every space.
_CLEAN_RUN = (f"[{_code_points(CLEAN_PUNCTUATION + ''.join(c for c in WHITESPACE_CHARS if ord(c) < 256))}"
              rf"[\x{{1680}}-\x{{3000}}&&[{_code_points(''.join(c for c in WHITESPACE_CHARS if ord(c) >= 256))}]]]+")

_COMMENT = r"(?s)<!--.*?-->"
_SCRIPT_STYLE = r"(?is)<(script|style)\b[^>]*>.*?</\1\s*>"
_TAG = r"(?s)<[^>]*>"
_ENTITY = r"&(?:#[0-9]+|#[xX][0-9a-fA-F]+|[A-Za-z][A-Za-z0-9]*);"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


@lru_cache(maxsize=1)
def _entity_maps_json() -> str:
    """HTML5 named character references (with their trailing ';'), grouped by first letter, as JSON.

    Built from the Python standard library's HTML5 table, so the maps follow
    the HTML standard rather than a hand-kept list. Grouping keeps every map
    lookup (a linear scan in Spark) to a few dozen entries.
    """
    groups: dict[str, dict[str, str]] = {}
    for name, value in html.entities.html5.items():
        if name.endswith(";"):
            groups.setdefault(name[0], {})[f"&{name}"] = value
    return json.dumps(groups, ensure_ascii=False, sort_keys=True)


def _decode_entity_sql(e: str) -> str:
    """SQL for decoding one character reference held in lambda variable e."""
    body = f"regexp_extract({e}, {sql_string(r'^&#[xX]?([0-9a-fA-F]+);$')}, 1)"
    code = (f"(CASE WHEN startswith({e}, '&#x') OR startswith({e}, '&#X') "
            f"THEN try_cast(conv({body}, 16, 10) AS BIGINT) ELSE try_cast({body} AS BIGINT) END)")
    # HTML5 rules for numeric references, from the standard library's tables: some
    # numbers map to other characters (0x80..0x9F as windows-1252), surrogates and
    # out-of-range numbers give U+FFFD, and non-characters and controls give ''.
    remap = "map(" + ", ".join(f"{k}L, {sql_string(v)}" for k, v in sorted(html._invalid_charrefs.items())) + ")"
    dropped = "array(" + ", ".join(f"{c}L" for c in sorted(html._invalid_codepoints)) + ")"
    numeric = (
        f"CASE WHEN element_at({remap}, {code}) IS NOT NULL THEN element_at({remap}, {code}) "
        f"WHEN {code} IS NULL OR {code} > 1114111 OR ({code} >= 55296 AND {code} <= 57343) THEN {sql_string(chr(0xFFFD))} "
        f"WHEN array_contains({dropped}, {code}) THEN '' "
        f"ELSE decode(unhex(lpad(hex({code}), 8, '0')), 'UTF-32') END"
    )
    # A foldable from_json over a literal: the optimizer turns it into one nested map literal.
    by_letter = f"from_json({sql_string(_entity_maps_json())}, 'map<string,map<string,string>>')"
    named = f"element_at(element_at({by_letter}, substring({e}, 2, 1)), {e})"
    return f"CASE WHEN startswith({e}, '&#') THEN {numeric} ELSE coalesce({named}, {e}) END"


@lru_cache(maxsize=64)
def _decode_entities_sql(path: str) -> str:
    c = sql_ident(path)
    pieces = f"split({c}, {sql_string(_ENTITY)}, -1)"
    ents = f"regexp_extract_all({c}, {sql_string('(' + _ENTITY + ')')}, 1)"
    joined = f"array_join(zip_with({pieces}, {ents}, (p, e) -> concat(p, coalesce({_decode_entity_sql('e')}, ''))), '')"
    return f"CASE WHEN {c} IS NULL THEN NULL WHEN NOT contains({c}, '&') THEN {c} ELSE {joined} END"


def decode_entities(c) -> Column:
    """Decode HTML5 named and numeric character references in one pass.

    The text is split around references; each reference is decoded on its own
    and the pieces are joined again, so '&amp;lt;' becomes '&lt;' and not '<'.
    c is a column name or dotted path; the whole decoder is one SQL expression.
    """
    return F.expr(_decode_entities_sql(c))


def strip_markup(c) -> Column:
    """Remove comments, script and style elements and every remaining tag.

    Text between tags is kept exactly: no separator is inserted, so
    '<li>Java</li><li>SQL</li>' gives 'JavaSQL'.
    """
    c = _col(c)
    out = F.regexp_replace(c, _COMMENT, "")
    out = F.regexp_replace(out, _SCRIPT_STYLE, "")
    return F.regexp_replace(out, _TAG, "")


def with_html_text(df: DataFrame, src, dst: str) -> DataFrame:
    """df plus column dst: the text of src with markup stripped and references decoded.

    No trimming. The stripped text gets its own column first, so the decoder
    reads it by name and the stripping runs once per row.
    """
    tmp = f"_{dst}_markup_free"
    return df.withColumn(tmp, strip_markup(src)).withColumn(dst, decode_entities(tmp)).drop(tmp)


def clean_text(c) -> Column:
    """Turn the fixed punctuation set into spaces and collapse white-space runs.

    No trimming and no case change. NULL stays NULL.
    """
    return F.regexp_replace(_col(c), _CLEAN_RUN, " ")


def trim_unicode(c) -> Column:
    """Trim leading and trailing Unicode white space (Spark's trim only strips spaces)."""
    return F.btrim(_col(c), F.lit(WHITESPACE_CHARS))


def pad(c) -> Column:
    """' ' + x + ' ', with NULL read as ''."""
    return F.concat(F.lit(" "), F.coalesce(_col(c), F.lit("")), F.lit(" "))


def tag_text(c) -> Column:
    """The text that tagging reads: lower-cased, cleaned, padded with one space per side."""
    return F.lower(clean_text(pad(c)))


def name_key(c) -> Column:
    """What two spellings of one name share: letters in lower case and composed form, single spaces, none around.

    Punctuation, quotes and accents count. NULL stays NULL. Composition is that of the
    ICU library on Spark's class path; plain ASCII text doesn't need it.
    """
    low = F.lower(_col(c))
    composed = F.java_method(F.lit("com.ibm.icu.text.Normalizer"), F.lit("compose"), low, F.lit(False))
    spaced = F.translate(F.when(low.rlike(r"[^\x00-\x7f]"), composed).otherwise(low), WHITESPACE_CHARS, " " * len(WHITESPACE_CHARS))
    return F.trim(F.regexp_replace(spaced, "  +", " "))
