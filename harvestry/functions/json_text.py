"""Judging JSON text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Text before a number, which may hold whole strings, and then the number. Every repetition
# is possessive, so that long strings are passed in a loop and not by recursion.
_NUMBER = (r'\G((?:[^"0-9-]++|"[^"\\]*+(?:\\.[^"\\]*+)*+")*+)'
           r'(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?+[0-9]++)?+)(?=[\s,\]}]|\z)')
# What a number with a fraction or an exponent looks like; it may also match inside a string.
_INEXACT = r"[:,\[]\s*+-?[0-9]++[.eE][0-9+-]"
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def is_json(body: Column | str, opening: str) -> Column:
    """Whether text is exactly one valid JSON value that begins with opening: '{' or '['.

    Spark's JSON functions read the first value of a text and ignore what follows.
    Wrapped in brackets, the text is one array, in which trailing text is an error
    and a second value a second element.
    """
    text = F.col(body) if isinstance(body, str) else body
    values = F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<string>", _STRICT)
    first = F.ltrim(F.translate(text, "\r\n\t", "   ")).startswith(opening)
    return F.coalesce(first & (F.size(values) == 1), F.lit(False))


def numbers_as_text(text: Column) -> Column:
    """JSON text with its numbers in quotes.

    Spark reads a number into a text column by way of a double, which turns 1200.50
    into 1200.5 and 1e3 into 1000.0. In quotes, the literal is kept as written.
    """
    return F.when(text.rlike(_INEXACT), F.regexp_replace(text, _NUMBER, '$1"$2"')).otherwise(text)


def json_object(body: Column | str, schema: T.StructType) -> Column:
    """The fields of a text that is exactly one valid JSON object, else NULL; numbers in text columns as written.

    The text is parsed once. Wrapped in brackets it is an array, in which trailing
    text is an error and a second value a second element.
    """
    text = F.col(body) if isinstance(body, str) else body
    array = F.from_json(F.concat(F.lit("["), numbers_as_text(text), F.lit("]")), T.ArrayType(schema), _STRICT)
    return F.get(F.get(F.filter(F.array(array), lambda a: F.size(a) == 1), 0), 0)
