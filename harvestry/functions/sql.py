"""Building large expressions as one SQL string.

A Column built operator by operator costs one round trip to the JVM per
operator; a dictionary of a hundred patterns or the character-reference
decoder would need hundreds. These helpers write the same expression as SQL
text, parsed once by Spark.
"""

from __future__ import annotations


def sql_string(value: str) -> str:
    """A Spark SQL string literal for value (backslashes and quotes escaped)."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def sql_ident(path: str) -> str:
    """A column reference: each dotted part quoted with backticks."""
    return ".".join("`" + p.replace("`", "``") + "`" for p in path.split("."))
