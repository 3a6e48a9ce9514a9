"""Dictionary tagging: label every text with the dictionary labels whose patterns occur
as word prefixes.

Rule: on the tag text t (cleaned, lower-cased, padded with one space per side),
a label matches when t contains ' ' + pattern for any of its patterns, exactly
as written (a trailing space makes the pattern whole-word). Labels come out per
category, each once, in dictionary order; no match gives an empty list.

Two plans compute the same result:

* ``expression``: for dictionaries of a few hundred patterns the whole
  dictionary compiles into one projection of ``contains`` tests. It is narrow
  (no shuffle). One pass over t first takes the longest pattern that begins each
  word, and the tests read these few patterns instead of the whole text.
* ``join``: for large dictionaries every word start of t yields a short window
  of text; windows are keyed by their first characters, equi-joined to the
  dictionary keyed the same way, confirmed with ``startswith`` and regrouped.
  The dictionary side is broadcast only when its measured size is under a limit.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache
from os.path import commonprefix

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from harvestry.functions.sql import sql_ident, sql_string

# Dictionary category -> summary field, in the order the summary lists them.
CATEGORY_FIELDS = {
    "programmingLanguages": "programming_languages",
    "frameworks": "frameworks",
    "technologies": "technologies",
    "businessSoftware": "business_software",
    "general": "general_keywords",
}
TAG_FIELDS = list(CATEGORY_FIELDS.values())

# Above this many patterns the dictionary is not compiled into an expression.
EXPRESSION_PATTERN_LIMIT = 400
# Dictionaries up to this many bytes of text are broadcast to the join.
BROADCAST_BYTES = 64 << 20
# Characters of a window used as the join key.
KEY_CHARS = 3


@dataclass
class Taxonomy:
    """One dictionary as rows (category, label, label_pos, pattern_pos, pattern)."""

    rows: DataFrame
    _small: list | None = None
    _checked: bool = False

    @staticmethod
    def from_scan(taxonomy_rows: DataFrame, dict_id: int) -> "Taxonomy":
        return Taxonomy(
            taxonomy_rows.where(F.col("dict_id") == F.lit(dict_id)).select(
                "category", "label", "label_pos", "pattern_pos", "pattern"
            )
        )

    @staticmethod
    def from_file(spark: SparkSession, path: str) -> "Taxonomy":
        """A dictionary that users edit as a JSON file: category -> label -> [patterns]."""
        body = spark.read.text(path, wholetext=True).select(F.lit(0).alias("dict_id"), F.col("value").alias("body"))
        return Taxonomy.from_scan(taxonomy_rows(body), 0)

    def small_rows(self) -> list | None:
        """The dictionary's rows when it has at most EXPRESSION_PATTERN_LIMIT patterns, else None.

        At most EXPRESSION_PATTERN_LIMIT + 1 rows reach the driver, once per dictionary.
        """
        if not self._checked:
            rows = [tuple(r) for r in self.rows.limit(EXPRESSION_PATTERN_LIMIT + 1).collect()]
            self._small = rows if len(rows) <= EXPRESSION_PATTERN_LIMIT else None
            self._checked = True
        return self._small


def _empty_tags() -> Column:
    return F.array().cast("array<string>")


@lru_cache(maxsize=32)
def _compile_sql(dictionary: tuple, text_col: str) -> dict[str, str]:
    """One SQL expression per summary field: the field's labels whose patterns occur in text_col."""
    by_field: dict[str, dict[tuple[int, str], list[str]]] = {f: {} for f in TAG_FIELDS}
    for category, label, label_pos, _pattern_pos, pattern in sorted(dictionary, key=lambda r: (r[0], r[2], r[3])):
        field = CATEGORY_FIELDS.get(category)
        if field is not None:
            by_field[field].setdefault((label_pos, label), []).append(pattern)
    t = sql_ident(text_col)
    out = {}
    for field, labels in by_field.items():
        if not labels:
            out[field] = "CAST(array() AS array<string>)"
            continue
        tests = [
            "CASE WHEN " + " OR ".join(f"contains({t}, {sql_string(' ' + p)})" for p in patterns)
            + f" THEN {sql_string(label)} END"
            for (_pos, label), patterns in sorted(labels.items())
        ]
        out[field] = f"array_distinct(array_compact(array({', '.join(tests)})))"
    return out


def _compile(dictionary: list, text_col: str) -> dict[str, Column]:
    """Five tag-list columns over the named text column for a dictionary given as rows."""
    sql = _compile_sql(tuple(tuple(r) for r in dictionary), text_col)
    return {field: F.expr(expr) for field, expr in sql.items()}


def _longest_of(patterns: set[str]) -> str:
    """A regular expression for the longest of the patterns that begins a text; they branch where they differ."""
    branches = []
    for first in sorted({p[0] for p in patterns if p}):
        alike = [p for p in patterns if p[:1] == first]
        shared = commonprefix(alike)
        branches.append("".join(rf"\x{{{ord(c):x}}}" for c in shared) + _longest_of({p[len(shared):] for p in alike}))
    return f"(?:{'|'.join(branches)})" + ("?" if "" in patterns else "") if branches else ""


def possible_hits(text: str, patterns: list[str]) -> Column:
    """The longest pattern that begins each word of the named text column, each once, after a space and joined to one text.

    ' ' + pattern occurs in them exactly if it occurs in the whole text: any other pattern that
    begins the same word begins the longest one too, and no pattern holds the character between them.
    """
    if "" in patterns:
        return F.col(text)
    used = set("".join(patterns))
    between = next(c for c in map(chr, range(1, 0xD800)) if c not in used and c != " ")
    found = F.regexp_extract_all(F.col(text), F.lit(f" (?=({_longest_of(set(patterns))}))"), 1)
    return F.concat(F.lit(" "), F.array_join(F.array_distinct(found), between + " "))


def tag_columns_expression(taxonomy: Taxonomy, text: str) -> dict[str, Column]:
    """Five tag-list columns as one expression each (small dictionaries only)."""
    rows = taxonomy.small_rows()
    if rows is None:
        raise ValueError(f"dictionary has over {EXPRESSION_PATTERN_LIMIT} patterns; use the join plan")
    return _compile(rows, text)


def dictionary_hits(df: DataFrame, key_cols: list[str], text_col: str, dictionary: DataFrame) -> DataFrame:
    """key_cols and the dictionary's columns for every pattern that begins a word of the tag text.

    dictionary has a column pattern and any others. A hit may come out more than once.
    """
    stats = dictionary.agg(
        F.max(F.length("pattern")).alias("max_len"),
        F.sum(F.octet_length(F.concat_ws("", *dictionary.columns))).alias("size"),
        F.collect_set(F.least(F.length("pattern"), F.lit(KEY_CHARS))).alias("key_lengths"),
    ).collect()[0]
    max_len = int(stats["max_len"] or 0)
    # At most KEY_CHARS + 1 distinct numbers: the key lengths the dictionary uses.
    key_lengths = sorted(int(k) for k in stats["key_lengths"] or []) or [KEY_CHARS]
    dict_keyed = dictionary.withColumn("key", F.substring("pattern", 1, KEY_CHARS))
    if (stats["size"] or 0) <= BROADCAST_BYTES:
        dict_keyed = F.broadcast(dict_keyed)
    # Every space of t starts a window of the next max_len characters (lookahead, so
    # windows overlap). A match of ' ' + p is exactly a window that starts with p.
    windows = F.array_distinct(
        F.regexp_extract_all(F.col(text_col), F.lit("(?s) (?=(.{0,%d}))" % max_len), 1)
    )
    # A window is keyed once per key length the dictionary uses, so patterns
    # shorter than KEY_CHARS (keyed by their whole text) are offered too.
    keyed = F.flatten(
        F.transform(
            windows,
            lambda w: F.array(*[F.struct(w.alias("window"), F.substring(w, 1, k).alias("key")) for k in key_lengths]),
        )
    )
    exploded = df.select(*key_cols, F.explode(keyed).alias("w")).select(*key_cols, "w.window", "w.key")
    candidates = exploded.join(dict_keyed, "key")
    return candidates.where(F.col("window").startswith(F.col("pattern"))).select(*key_cols, *dictionary.columns)


def _tag_by_join(df: DataFrame, key_cols: list[str], text_col: str, taxonomy: Taxonomy) -> DataFrame:
    """Join plan: key_cols + the five tag lists, for rows with at least one match."""
    dictionary = taxonomy.rows.where(F.col("category").isin(list(CATEGORY_FIELDS)))
    hits = dictionary_hits(df, key_cols, text_col, dictionary.select("category", "label", "label_pos", "pattern"))
    aggs = [
        F.array_distinct(F.transform(
            F.array_sort(
                F.collect_set(F.when(F.col("category") == cat, F.struct("label_pos", "label")))
            ),
            lambda s: s["label"],
        )).alias(field)
        for cat, field in CATEGORY_FIELDS.items()
    ]
    return hits.groupBy(*key_cols).agg(*aggs)


def add_tags(df: DataFrame, text_col: str, taxonomy: Taxonomy, key_cols: list[str], plan: str = "auto") -> DataFrame:
    """Add the five tag-list columns to df, computed from the tag text in text_col.

    key_cols must identify rows uniquely (they are the regroup key of the join plan).
    """
    if plan == "auto":
        plan = "expression" if taxonomy.small_rows() is not None else "join"
    if plan == "expression":
        cols = tag_columns_expression(taxonomy, "_hits")
        hits = df.withColumn("_hits", possible_hits(text_col, [r[-1] for r in taxonomy.small_rows()]))
        return hits.select("*", *[cols[f].alias(f) for f in TAG_FIELDS]).drop("_hits")
    tags = _tag_by_join(df, key_cols, text_col, taxonomy)
    joined = df.join(tags, key_cols, "left")
    return joined.select(
        *[c for c in df.columns],
        *[F.coalesce(F.col(f), _empty_tags()).alias(f) for f in TAG_FIELDS],
    )


def taxonomy_rows(keyword_dicts: DataFrame) -> DataFrame:
    """One row per pattern: dict_id, category, label, label_pos, pattern_pos, pattern.

    Positions follow the order labels and patterns are written in the body.
    """
    parsed = keyword_dicts.select(
        "dict_id", F.from_json("body", "map<string, map<string, array<string>>>").alias("cats")
    )
    cats = parsed.select("dict_id", F.explode("cats").alias("category", "labels"))
    labels = cats.select("dict_id", "category", F.posexplode("labels").alias("label_pos", "label", "patterns"))
    return labels.select(
        "dict_id",
        "category",
        "label",
        F.col("label_pos").cast("int").alias("label_pos"),
        F.posexplode("patterns").alias("pattern_pos", "pattern"),
    ).select(
        F.col("dict_id").cast("bigint").alias("dict_id"),
        "category",
        "label",
        "label_pos",
        F.col("pattern_pos").cast("int").alias("pattern_pos"),
        "pattern",
    )


def label_changes(texts: DataFrame, id_col: str, text_col: str, current: Taxonomy, edited: Taxonomy) -> DataFrame:
    """How many texts get each label under two dictionaries, which are matched in one pass.

    Returns, for every category and label with a pattern in either dictionary, n_current,
    n_edited, n_gained (only under the edited one) and n_lost (only under the current one).
    Categories that summaries have no list for give no labels.
    """
    both = current.rows.select("category", "label", "pattern", F.lit(False).alias("edited")).unionByName(
        edited.rows.select("category", "label", "pattern", F.lit(True).alias("edited")))
    hits = dictionary_hits(texts, [id_col], text_col, both.where(F.col("category").isin(list(CATEGORY_FIELDS))))
    per_text = hits.groupBy(id_col, "category", "label").agg(
        F.bool_or(~F.col("edited")).alias("old"), F.bool_or("edited").alias("new"))
    counts = per_text.groupBy("category", "label").agg(
        F.count_if("old").alias("n_current"), F.count_if("new").alias("n_edited"),
        F.count_if(F.col("new") & ~F.col("old")).alias("n_gained"), F.count_if(F.col("old") & ~F.col("new")).alias("n_lost"))
    labels = both.select("category", "label").distinct()
    return labels.join(counts, ["category", "label"], "left").na.fill(0)
