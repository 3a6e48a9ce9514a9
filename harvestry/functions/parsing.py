"""Field parsers for loosely typed advert values: numbers, salaries, dates, flags, addresses.

Every parser returns plain Column expressions. Bad values never fail a job
(ANSI casts are replaced by regex guards and try_cast); they yield NULL or a
validity flag that the quarantine reads.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from harvestry.functions.text import trim_unicode

# A number as the nested-format portal writes salaries: optional white space and sign, digits
# with an optional '.' fraction, an optional exponent, optional white space.
SIGNED_NUMBER = r"^(?U)\s*[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\s*$"
# A salary token of the flat-format portal after trimming: ASCII digits with an optional fraction.
PLAIN_DECIMAL = r"^[0-9]+(\.[0-9]+)?\z"
# ISO-8601 as accepted for advert dates: a date, optionally a time (minutes,
# seconds, fraction) and then optionally 'Z' or a +HH:mm / -HH:mm offset.
ISO_DATETIME = (
    r"^([0-9]{4}-[0-9]{2}-[0-9]{2})"
    r"(?:[T ]([0-9]{2}:[0-9]{2}(?::[0-9]{2}(?:\.[0-9]+)?)?)(Z|[+-](?:[01][0-9]|2[0-3]):[0-5][0-9])?)?\z"
)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_signed_number(c) -> Column:
    """Text to double when it is a plain (optionally signed, exponent) number, else NULL."""
    c = _col(c)
    return F.when(c.rlike(SIGNED_NUMBER), trim_unicode(c).try_cast("double"))


def salary_bounds(salary_from, salary_to, rate_per) -> Column:
    """Nested-format salary: struct(valid, salary_min, salary_max, is_hourly_rate).

    A value is unset when NULL, '' or numerically zero. A set value that is not
    a number makes the record invalid. A missing minimum is 0, a missing
    maximum is the minimum; bounds are never reordered. Any rate other than
    exactly 'MONTHLY' (NULL included) counts as hourly.
    """
    f, t = _col(salary_from), _col(salary_to)
    fv, tv = parse_signed_number(f), parse_signed_number(t)
    f_set = f.isNotNull() & (f != "") & ~F.coalesce(fv == 0, F.lit(False))
    t_set = t.isNotNull() & (t != "") & ~F.coalesce(tv == 0, F.lit(False))
    valid = ~((f_set & fv.isNull()) | (t_set & tv.isNull()))
    s_min = F.when(f_set, fv).otherwise(F.lit(0.0))
    s_max = F.when(t_set, tv).otherwise(s_min)
    hourly = ~F.coalesce(_col(rate_per) == "MONTHLY", F.lit(False))
    return F.struct(
        valid.alias("valid"),
        F.when(valid, s_min).alias("salary_min"),
        F.when(valid, s_max).alias("salary_max"),
        hourly.alias("is_hourly_rate"),
    )


def salary_range_split(c) -> Column:
    """Flat-format salary text 'from-to' or one number: struct(valid, salary_min, salary_max).

    The first and the last '-'-separated tokens, trimmed, are the bounds.
    """
    c = _col(c)
    parts = F.split(c, "-", -1)
    first = trim_unicode(F.get(parts, 0))
    last = trim_unicode(F.get(parts, F.size(parts) - 1))
    ok = c.isNotNull() & first.rlike(PLAIN_DECIMAL) & last.rlike(PLAIN_DECIMAL)
    return F.struct(
        F.coalesce(ok, F.lit(False)).alias("valid"),
        F.when(ok, first.cast("double")).alias("salary_min"),
        F.when(ok, last.cast("double")).alias("salary_max"),
    )


def address_split(c) -> Column:
    """Flat-format address: struct(country_code, city_name) by token position.

    Token 0 is the country; the city is token 2, or token 3 when token 2 holds
    a postal code ('LV-'); missing tokens give NULL.
    """
    c = _col(c)
    parts = F.split(c, ",", -1)
    n = F.size(parts)
    t2 = F.get(parts, 2)
    city = (
        F.when(n < 3, F.lit(None).cast("string"))
        .when(t2.contains("LV-"), trim_unicode(F.get(parts, 3)))
        .otherwise(trim_unicode(t2))
    )
    return F.struct(
        trim_unicode(F.get(parts, 0)).alias("country_code"),
        F.when(c.isNotNull(), city).alias("city_name"),
    )


def parse_iso_utc(c) -> Column:
    """ISO-8601 text to a zone-less UTC timestamp, or NULL when it does not qualify.

    Independent of the session time zone: the wall-clock part is read as
    timestamp_ntz and an explicit offset is subtracted.
    """
    c = _col(c)
    date_part = F.regexp_extract(c, ISO_DATETIME, 1)
    time_part = F.regexp_extract(c, ISO_DATETIME, 2)
    zone = F.regexp_extract(c, ISO_DATETIME, 3)
    wall_text = F.when(time_part == "", date_part).otherwise(F.concat(date_part, F.lit(" "), time_part))
    wall = wall_text.try_cast("timestamp_ntz")
    sign = F.when(zone.startswith("-"), F.lit(-1)).otherwise(F.lit(1))
    hours = F.substring(zone, 2, 2).try_cast("int")
    minutes = F.substring(zone, 5, 2).try_cast("int")
    offset = F.make_dt_interval(F.lit(0), sign * hours, sign * minutes, F.lit(0))
    utc = F.when((zone == "") | (zone == "Z"), wall).otherwise(wall - offset)
    return F.when(c.rlike(ISO_DATETIME), utc)


def truthy(c) -> Column:
    """Flag truthiness: false for NULL, '', '0' and 'false' in any case; true otherwise."""
    c = _col(c)
    return ~(c.isNull() | F.lower(c).isin("", "0", "false"))


def experience_years(text, inflected: bool = False) -> Column:
    """Largest 'N years' figure in cleaned, lower-cased text, as a double; 0 when none.

    A mention is a word boundary, ASCII digits, an optional '+', white space and
    the whole word 'year', 'years' or 'gad' ('inflected' also accepts the
    Latvian case forms). Word characters are Unicode letters, digits and '_'.
    """
    units = ["year", "years", "gad"]
    if inflected:
        # Latvian forms of "year": gads, gadi, gadu, gadus, gadiem, gada, gadā, gadam, gados.
        units += ["gads", "gadi", "gadu", "gadus", "gadiem", "gada", "gadā", "gadam", "gados"]
    word = r"[\p{L}\p{N}_]"
    # The character before the number is looked at only once a digit is found, not at every place of the text.
    pattern = rf"([0-9](?<!{word}[0-9])[0-9]*)\+?(?U)\s+(?:{'|'.join(units)})(?!{word})"
    found = F.regexp_extract_all(_col(text), F.lit(pattern), 1)
    return F.coalesce(F.array_max(F.transform(found, lambda x: x.try_cast("double"))), F.lit(0.0))
