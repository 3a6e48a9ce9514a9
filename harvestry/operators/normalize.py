"""From parsed detail payloads to canonical posting records, with a quarantine.

Every step is a projection over one payload row except the attachment lookups,
which are equi-joins on the image file id. Summaries (skill tags, years of
experience, languages) are computed in the same pass. Rejected records are not
dropped silently: ``judge_details`` gives every landed detail exactly one
verdict, and the normalisers are its accepted rows. All take detail payloads
without redelivered copies (``sources.payloads.detail_payloads``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from harvestry import schemas
from harvestry.functions import parsing
from harvestry.functions.rows import keep_where
from harvestry.functions.sql import sql_ident
from harvestry.functions.tagging import TAG_FIELDS, Taxonomy, add_tags
from harvestry.functions.text import clean_text, pad, trim_unicode, with_html_text
from harvestry.portals import PORTALS
from harvestry.session import materialize
from harvestry.sources.details import parse_flat, parse_nested

_KEYS = ["fetch_id", "website", "web_id", "fetched_at", "landed_at"]
# Each recognised text is joined in so many copies, so that the fetches of one file are dealt over as many tasks.
TEXT_COPIES = 4


def _empty() -> Column:
    return F.array().cast("array<string>")


def _pads(path: str, field: str) -> Column:
    """Concatenation of ' ' + element.field + ' ' over an array of structs at path (NULL array gives '')."""
    item = sql_ident(field)
    return F.expr(f"coalesce(array_join(transform({sql_ident(path)}, x -> concat(' ', coalesce(x.{item}, ''), ' ')), "
                  f"''), '')")


# ---------------------------------------------------------------- nested portal


def description_select(parsed: DataFrame) -> DataFrame:
    """Add desc_source ('native', 'sections' or 'reject') and raw_description.

    The native translation wins when its key is present; a JSON-null
    translation rejects. Otherwise the non-empty description sections are
    joined, each padded with one space per side.
    """
    a = F.col("adv")
    native = a["nativeTranslation"]
    sections = a["details"]["standardDetails"]
    joined = F.array_join(
        F.transform(
            F.filter(sections, lambda s: s["content"].isNotNull() & (s["content"] != "")),
            lambda s: pad(s["content"]),
        ),
        "",
    )
    source = (
        F.when(F.col("has_native") & native.isNotNull(), F.lit("native"))
        .when(F.col("has_native"), F.lit("reject"))
        .when(sections.isNotNull(), F.lit("sections"))
        .otherwise(F.lit("reject"))
    )
    raw = (
        F.when(source == "native", pad(native["content"]))
        .when(source == "sections", joined)
    )
    return parsed.withColumn("desc_source", source).withColumn("raw_description", raw)


def ocr_langs(languages_iso: Column) -> Column:
    """Recognition languages from the advert's language codes: 'eng', 'lav' or 'eng+lav'."""
    has_en = F.coalesce(F.array_contains(languages_iso, "en"), F.lit(False))
    has_lv = F.coalesce(F.array_contains(languages_iso, "lv"), F.lit(False))
    return F.when(has_en & ~has_lv, F.lit("eng")).when(has_lv & ~has_en, F.lit("lav")).otherwise(F.lit("eng+lav"))


def fetched_files(attachments: DataFrame) -> DataFrame:
    """Files with at least one successful fetch: file_id, image_type of the latest such fetch."""
    ok = attachments.where(F.col("status") == 200)
    latest = ok.groupBy("file_id").agg(F.max(F.struct("fetched_at", "content_type")).alias("_l"))
    return latest.select("file_id", F.expr("substr(_l.content_type, instr(_l.content_type, '/') + 1)").alias("image_type"))


def _with_file(parsed: DataFrame) -> DataFrame:
    a = F.col("adv")
    fid = a["details"]["fileDetails"]["fileId"]
    iso = F.transform(a["languages"], lambda x: x["iso"])
    return parsed.withColumn("file_id", F.when(fid != "", fid)).withColumn("ocr_langs", ocr_langs(iso))


def attachment_ocr_plan(parsed: DataFrame, attachments: DataFrame) -> DataFrame:
    """Adverts described by an image: fetch_id, web_id, file_id, image_type, ocr_langs."""
    adverts = keep_where(_with_file(parsed), F.col("found") & F.col("file_id").isNotNull())
    return adverts.join(fetched_files(attachments), "file_id", "left").select(
        "fetch_id", "web_id", "file_id", "image_type", "ocr_langs"
    )


def ocr_lookup(attachments: DataFrame, ocr_text: DataFrame) -> DataFrame:
    """Recognised texts usable for merging: (file_id, ocr_langs, _ocr) of files fetched successfully.

    One narrow table, so the adverts meet a single join; the planner
    broadcasts it when its measured size allows and shuffles otherwise. Of
    several texts for one file and language the last in order is used, so an
    advert never comes out twice.
    """
    ok_files = attachments.where(F.col("status") == 200).select("file_id").distinct()
    texts = ocr_text.groupBy("file_id", F.col("langs").alias("ocr_langs")).agg(F.max("text").alias("_ocr"))
    return texts.join(ok_files, "file_id", "left_semi")


def attachment_text_merge(described: DataFrame, attachments: DataFrame, ocr_text: DataFrame) -> DataFrame:
    """Add merged_description and ocr_used to adverts whose description was selected.

    Recognised text T is appended as ' ' + T + ' ' when the file was fetched
    successfully and text in the advert's recognition languages exists.

    Most adverts have no file. The join would send all of them, with their texts, to
    the task of the null key, so their rows are dealt by fetch_id instead.
    """
    adverts = described if "ocr_langs" in described.columns else _with_file(described)
    place = F.xxhash64("fetch_id")
    adverts = adverts.withColumn("_part", F.when(F.col("file_id").isNull(), place).otherwise(F.pmod(place, F.lit(TEXT_COPIES))))
    texts = ocr_lookup(attachments, ocr_text).withColumn(
        "_part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(TEXT_COPIES - 1).cast("long"))))
    joined = adverts.join(texts, ["file_id", "ocr_langs", "_part"], "left").drop("_part")
    used = F.col("_ocr").isNotNull() & F.col("file_id").isNotNull()
    merged = F.when(used, F.concat(F.col("raw_description"), pad(F.col("_ocr")))).otherwise(F.col("raw_description"))
    return joined.withColumn("merged_description", merged).withColumn("ocr_used", used).drop("_ocr")


def location_lookup_cols() -> dict[str, Column]:
    """country_found, country_code and city_name from the lookups inside the same payload."""
    loc = F.col("adv")["highlights"]["location"]
    cid, tid = loc["countryId"], loc["townId"]
    found = F.coalesce(F.map_contains_key(F.col("countries"), cid), F.lit(False))
    town = F.get(F.filter(F.col("towns"), lambda t: t["id"] == tid), 0)
    return {
        "country_found": found,
        "country_code": F.when(found, F.try_element_at(F.col("countries"), cid)["iso"]),
        "city_name": town["name"],
    }


def nested_fields(details: DataFrame) -> DataFrame:
    """Every parsed nested-format detail with its posting fields and validity, before any join.

    Validity never depends on the attached image text, so the quarantine reads
    this stage alone and never pays for the attachment join.
    """
    described = _with_file(description_select(parse_nested(details)))
    a = F.col("adv")
    sal = parsing.salary_bounds(a["highlights"]["salaryFrom"], a["highlights"]["salaryTo"], a["highlights"]["ratePer"])
    published = parsing.parse_iso_utc(a["settings"]["dateStart"])
    expires = parsing.parse_iso_utc(a["settings"]["dateTo"])
    loc = location_lookup_cols()
    arrays_ok = (
        a["settings"]["keywords"].isNotNull()
        & a["skills"].isNotNull()
        & a["languages"].isNotNull()
        & a["details"].isNotNull()
        & F.col("towns").isNotNull()
    )
    out = described.select(
        *_KEYS,
        "json_ok",
        "found",
        "desc_source",
        "raw_description",
        "file_id",
        "ocr_langs",
        a["position"].alias("title"),
        a["employerName"].alias("employer"),
        sal.alias("_sal"),
        published.alias("published"),
        expires.alias("expires"),
        parsing.truthy(a["highlights"]["remoteWork"]).alias("remote"),
        loc["country_found"].alias("country_found"),
        loc["country_code"].alias("country_code"),
        loc["city_name"].alias("city_name"),
        F.concat(pad(a["position"]), _pads("adv.settings.keywords", "value"), _pads("adv.skills", "value")).alias(
            "_head"),
        F.transform(a["languages"], lambda x: x["iso"]).alias("languages"),
        F.concat(a["settings"]["keywords"]["value"], a["skills"]["value"]).alias("skill_names"),
        arrays_ok.alias("_arrays_ok"),
    )
    valid = (
        F.col("_arrays_ok")
        & (F.col("desc_source") != "reject")
        & F.col("country_found")
        & F.col("published").isNotNull()
        & F.col("expires").isNotNull()
        & F.col("_sal.valid")
    )
    return out.select(
        *_KEYS,
        "json_ok",
        "found",
        F.coalesce(valid, F.lit(False)).alias("valid"),
        "desc_source",
        "raw_description",
        "file_id",
        "ocr_langs",
        F.col("_sal.valid").alias("salary_valid"),
        (F.col("published").isNotNull() & F.col("expires").isNotNull()).alias("dates_valid"),
        "country_found",
        "title",
        "employer",
        F.col("_sal.salary_min").alias("salary_min"),
        F.col("_sal.salary_max").alias("salary_max"),
        F.col("_sal.is_hourly_rate").alias("hourly_rate"),
        "remote",
        "published",
        "expires",
        "country_code",
        "city_name",
        "_head",
        "languages",
        "skill_names",
    )


def nested_features(details: DataFrame, attachments: DataFrame, ocr_text: DataFrame) -> DataFrame:
    """Every parsed nested-format detail with the derived posting fields, texts and a validity flag."""
    merged = attachment_text_merge(nested_fields(details), attachments, ocr_text)
    stripped = with_html_text(merged, "merged_description", "stripped_description")
    stripped_text, described = F.col("stripped_description"), F.col("desc_source") != "reject"
    return stripped.select(
        "*",
        trim_unicode(F.col("stripped_description")).alias("description"),
        F.when(described, F.concat(F.col("_head"), pad(clean_text(stripped_text)))).alias("text_to_tag"),
        F.when(described, F.concat(F.col("_head"), pad(stripped_text))).alias("uncleaned_text"),
    ).drop("_head")


# ------------------------------------------------------------------ flat portal


def flat_features(details: DataFrame) -> DataFrame:
    """Every flat-format detail with the derived posting fields and a validity flag."""
    parsed = with_html_text(parse_flat(details), F.col("b.darba_apraksts"), "_stripped")
    b = F.col("b")
    sal = parsing.salary_range_split(b["alga_no_lidz"])
    addr = parsing.address_split(b["adrese"])
    published = parsing.parse_iso_utc(b["publicesanas_datums"])
    expires = parsing.parse_iso_utc(b["aktuala_lidz"])
    extra = b["papildus_prasibas"]
    stripped = F.col("_stripped")
    head = F.concat(
        pad(b["profesija"]),
        _pads("b.datorprasmes", "nosaukums"),
        _pads("b.esco_prasmes", "nosaukums"),
        F.when(extra.isNotNull() & (extra != ""), pad(extra)).otherwise(F.lit("")),
    )
    valid = (
        b["datorprasmes"].isNotNull()
        & b["esco_prasmes"].isNotNull()
        & b["valodu_zinasanas"].isNotNull()
        & sal["valid"]
        & published.isNotNull()
        & expires.isNotNull()
    )
    return parsed.select(
        *_KEYS,
        F.col("parsed").alias("json_ok"),
        F.col("parsed").alias("found"),
        F.coalesce(F.col("parsed") & valid, F.lit(False)).alias("valid"),
        sal["valid"].alias("salary_valid"),
        (published.isNotNull() & expires.isNotNull()).alias("dates_valid"),
        stripped.alias("stripped_description"),
        b["profesija"].alias("title"),
        b["uznemums"].alias("employer"),
        sal["salary_min"].alias("salary_min"),
        sal["salary_max"].alias("salary_max"),
        F.lit(None).cast("boolean").alias("hourly_rate"),
        parsing.truthy(b["ir_attalinati_veicams_darbs"]).alias("remote"),
        published.alias("published"),
        expires.alias("expires"),
        addr["country_code"].alias("country_code"),
        addr["city_name"].alias("city_name"),
        trim_unicode(stripped).alias("description"),
        F.when(F.col("parsed"), F.concat(head, pad(clean_text(stripped)))).alias("text_to_tag"),
        F.when(F.col("parsed"), F.concat(head, pad(stripped))).alias("uncleaned_text"),
        F.transform(b["valodu_zinasanas"], lambda x: x["valoda"]).alias("languages"),
        F.concat(b["datorprasmes"]["nosaukums"], b["esco_prasmes"]["nosaukums"]).alias("skill_names"),
    )


# -------------------------------------------------------------------- summaries


def summarize(df: DataFrame, taxonomy: Taxonomy, text_col: str = "text_to_tag", languages_col: str = "languages",
              key_cols: tuple[str, ...] = ("fetch_id",)) -> DataFrame:
    """Add summarized_description (five tag lists, year_exp, languages) from the tag text.

    The tag text is cleaned as a whole and lower-cased; tags and years are both
    read from it. Cleaning parts of it before changes nothing.
    """
    t = df.withColumn("_t", F.lower(clean_text(F.col(text_col))))
    tagged = add_tags(t, "_t", taxonomy, list(key_cols))
    summary = F.struct(
        F.coalesce(F.col(languages_col), _empty()).alias("languages"),
        F.col("frameworks"),
        parsing.experience_years(F.col("_t")).alias("year_exp"),
        F.col("technologies"),
        F.col("business_software"),
        F.col("programming_languages"),
        F.col("general_keywords"),
    )
    return tagged.withColumn("summarized_description", summary).drop("_t", *TAG_FIELDS)


_FEATURES = [*[c for c in schemas.POSTING_COLUMNS if c != "summarized_description"], "landed_at", "uncleaned_text", "languages"]
_FLAGS = ["json_ok", "found", "valid"]


def _accepted(features: DataFrame, taxonomy: Taxonomy) -> DataFrame:
    rows = keep_where(features.select(*_FEATURES, "valid"), "valid")
    return summarize(rows, taxonomy, "uncleaned_text").select(*schemas.POSTING_COLUMNS, "landed_at")


def _reason() -> Column:
    """Why a parsed detail is rejected; NULL if it is accepted."""
    return (F.when(~F.col("json_ok"), F.lit("bad_json")).when(~F.col("found"), F.lit("not_found"))
            .when(~F.col("valid"), F.lit("invalid")).alias("reject_reason"))


def feature_rejects(features: DataFrame) -> DataFrame:
    """Parsed details that a normaliser rejects: fetch_id, website, web_id, reject_reason.

    Only the validity columns are read, so the markup and tagging work of the
    accepted path is pruned away.
    """
    return keep_where(features.select("fetch_id", "website", "web_id", _reason()), F.col("reject_reason").isNotNull())


def normalize_nested(details: DataFrame, attachments: DataFrame, ocr_text: DataFrame, taxonomy: Taxonomy) -> DataFrame:
    """Accepted nested-format details as canonical postings (plus landed_at)."""
    return _accepted(nested_features(details, attachments, ocr_text), taxonomy)


def normalize_flat(details: DataFrame, taxonomy: Taxonomy) -> DataFrame:
    """Accepted flat-format details as canonical postings (plus landed_at)."""
    return _accepted(flat_features(details), taxonomy)


def _all_features(details: DataFrame, attachments: DataFrame, ocr_text: DataFrame) -> DataFrame:
    """Parsed details of both formats; the same web id on two portals stays two rows."""
    nested, flat = nested_features(details, attachments, ocr_text), flat_features(details)
    return nested.select(*_FEATURES, *_FLAGS).unionByName(flat.select(*_FEATURES, *_FLAGS))


def normalize_all(details: DataFrame, attachments: DataFrame, ocr_text: DataFrame, taxonomy: Taxonomy) -> DataFrame:
    """Accepted postings of every known portal (canonical columns plus landed_at)."""
    return _accepted(_all_features(details, attachments, ocr_text), taxonomy)


def untagged_postings(details: DataFrame, attachments: DataFrame, ocr_text: DataFrame) -> DataFrame:
    """The postings of normalize_all() without their summaries."""
    features = _all_features(details, attachments, ocr_text)
    return keep_where(features.select(*[c for c in _FEATURES if c not in ("uncleaned_text", "languages")], "valid"), "valid").drop("valid")


def named_skills(details: DataFrame) -> DataFrame:
    """website, web_id, fetched_at, fetch_id and skill_names (those in the portal's own skill fields) of accepted details."""
    cols = ["website", "web_id", "fetched_at", "fetch_id", "skill_names", "valid"]
    return keep_where(nested_fields(details).select(*cols).unionByName(flat_features(details).select(*cols)), "valid").drop("valid")


def posting_names(details: DataFrame) -> DataFrame:
    """employer, country_code and city_name of the postings of normalize_all(), without reading their texts."""
    cols = ["employer", "country_code", "city_name", "valid"]
    return keep_where(nested_fields(details).select(*cols).unionByName(flat_features(details).select(*cols)), "valid").drop("valid")


# ------------------------------------------------------------------- quarantine


def judge_details(details: DataFrame, attachments: DataFrame, ocr_text: DataFrame) -> DataFrame:
    """One verdict per landed detail fetch: accepted, or rejected with the first reason that applies.

    Reasons in order: unknown_source, http_status, bad_json, not_found (nested
    format only), invalid. The verdict depends only on the row itself, never
    on partitioning or arrival order.
    """
    cols = [*_KEYS, *_FLAGS]
    parsed = nested_fields(details).select(*cols).unionByName(flat_features(details).select(*cols))
    return _verdicts(details, parsed)


def _verdicts(details: DataFrame, parsed: DataFrame) -> DataFrame:
    """Verdicts on parsed details and on those that are not parsed."""
    unknown = F.col("website").isNull() | ~F.col("website").isin(list(PORTALS))
    unparsed = details.where((F.col("kind") == "detail") & (unknown | (F.col("status") >= 400))).select(
        *_KEYS, F.when(unknown, F.lit("unknown_source")).otherwise(F.lit("http_status")).alias("reject_reason"))
    return unparsed.unionByName(parsed.select(*_KEYS, _reason())).withColumn("accepted", F.col("reject_reason").isNull())


def judge_and_normalize(details: DataFrame, attachments: DataFrame, ocr_text: DataFrame,
                        taxonomy: Taxonomy) -> tuple[DataFrame, DataFrame]:
    """The verdicts of judge_details() and the postings of normalize_all(), from details parsed and stored once."""
    features = _all_features(details, attachments, ocr_text)
    # Rejected details get no summary, so their texts are not read.
    features = features.withColumn("uncleaned_text", F.when(F.col("valid"), F.col("uncleaned_text")))
    parsed = materialize(summarize(features, taxonomy, "uncleaned_text").drop("uncleaned_text", "languages"))
    return _verdicts(details, parsed), parsed.where("valid").select(*schemas.POSTING_COLUMNS, "landed_at")
