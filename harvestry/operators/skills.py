"""Skills over time, and skills that the dictionary does not know."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from harvestry.functions.tagging import TAG_FIELDS, Taxonomy, add_tags
from harvestry.functions.text import clean_text, tag_text, trim_unicode
from harvestry.session import ts_lit
from harvestry.sources.payloads import latest_by

ADVERT = ["website", "web_id"]
FIRST_MONDAY = dt.date(1970, 1, 5)


def _monday(week: Column) -> Column:
    return F.date_add(F.lit(FIRST_MONDAY), (week * 7).cast("int")).cast("timestamp_ntz")


def _week_of(time: Column) -> Column:
    """The number of the last Monday, 00:00, up to time; weeks are counted from FIRST_MONDAY."""
    return F.floor(F.datediff(time.cast("date"), F.lit(FIRST_MONDAY)) / 7)


def _week_from(time: Column) -> Column:
    """The number of the first Monday, 00:00, that is not before time."""
    week = _week_of(time)
    return F.when(time > _monday(week), week + 1).otherwise(week)


def skill_trend(postings: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Open adverts per skill on every Monday up to as_of: snapshot, category, label, n_open, n_new, median_salary.

    postings are canonical postings, one per fetch_id; those without a web_id are left out. On a
    Monday an advert counts with what was fetched of it last by then.
    """
    fetched = postings.where(F.col("web_id").isNotNull()).withColumn("week", _week_from(F.col("fetched_at")))
    carried = ["published", "expires", "salary_max", "hourly_rate", "summarized_description"]
    # Only the last fetch before a Monday can count, so an advert that is fetched all the time has one row a week.
    weekly = latest_by(fetched, [*ADVERT, "week"], ["fetched_at", "fetch_id"], carried)
    replaced = F.lead("week").over(Window.partitionBy(*ADVERT).orderBy("week"))
    begins = _week_from(F.col("published"))
    span = weekly.withColumn("begins", begins).withColumn("first", F.greatest("week", "begins")).withColumn(
        "last", F.least(replaced - 1, _week_from(F.col("expires")) - 1, _week_of(ts_lit(as_of)))).where("first <= last")
    tags = F.array(*[F.struct(F.lit(f).alias("category"), F.col(f"summarized_description.{f}").alias("labels")) for f in TAG_FIELDS])
    labels = span.withColumn("tag", F.explode(tags)).withColumn("label", F.explode("tag.labels"))
    salary = F.when((F.col("salary_max") > 0) & ~F.coalesce("hourly_rate", F.lit(False)), F.col("salary_max"))
    shown = labels.select(F.col("tag.category").alias("category"), "label", "begins", salary.alias("salary"),
                          F.explode(F.sequence("first", "last")).alias("week"))
    return shown.groupBy("week", "category", "label").agg(
        F.count("*").alias("n_open"), F.count_if(F.col("begins") == F.col("week")).alias("n_new"),
        F.median("salary").alias("median_salary"),
    ).select(_monday(F.col("week")).alias("snapshot"), "category", "label", "n_open", "n_new", "median_salary")


def unknown_skills(named: DataFrame, taxonomy: Taxonomy) -> DataFrame:
    """Skills that employers name but the dictionary has no label for: skill, n_adverts, n_websites.

    named comes from normalize.named_skills(). Of each advert, the newest detail counts. Names
    are the same skill if they are equal in lower case without punctuation.
    """
    newest = latest_by(named.where(F.col("web_id").isNotNull()), ADVERT, ["fetched_at", "fetch_id"], ["skill_names"])
    forms = F.transform("skill_names", lambda name: trim_unicode(F.lower(clean_text(name))))
    skills = newest.select("website", F.explode(F.array_distinct(forms)).alias("skill")).where("skill <> ''")
    counted = skills.groupBy("skill", "website").agg(F.count("*").alias("n")).groupBy("skill").agg(
        F.sum("n").alias("n_adverts"), F.count("*").alias("n_websites"))
    tagged = add_tags(counted.withColumn("_t", tag_text("skill")), "_t", taxonomy, ["skill"])
    return tagged.where(F.size(F.concat(*TAG_FIELDS)) == 0).select("skill", "n_adverts", "n_websites")
