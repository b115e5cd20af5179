"""Satisfaction survey reports, joined to the contacts the answers are about."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from supportlens.config import DEFAULT_MONTH, LOW_SCORES, OTHER_SCORES, RECONTACT_WINDOW_DAYS
from supportlens.functions.ratios import ratio
from supportlens.operators.quantiles import exact_quantiles
from supportlens.operators.threads import null_safe_keys
from supportlens.plans.common import Month, current_contacts, month_anchors
from supportlens.sources.tables import read_table

ID = "interaction_id"
CHANNEL = "interaction_channel"
PRODUCT = "classification_product"


def csat_by_segment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean satisfaction and top-two-box share per contact month, channel and provider."""
    responses = read_table(spark, tables_dir, "csat_responses", [ID, "csat_score"]).where(
        F.col("csat_score").isNotNull()
    )
    contacts = current_contacts(spark, tables_dir, [CHANNEL, "agent_company"])
    joined = responses.join(contacts, ID)
    out = joined.groupBy("month", CHANNEL, "agent_company").agg(
        F.count(F.lit(1)).alias("responses"),
        F.avg("csat_score").alias("mean_csat"),
        F.count_if(F.col("csat_score") >= 4).alias("_top2"),
    )
    return out.select(
        "month", CHANNEL, "agent_company", "responses", "mean_csat", ratio("_top2", "responses").alias("top2_share")
    ).orderBy("month", CHANNEL, "agent_company")


def nps_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Net promoter score per merchant country and contact month."""
    responses = read_table(spark, tables_dir, "csat_responses", [ID, "nps_score"]).where(
        F.col("nps_score").isNotNull()
    )
    contacts = current_contacts(spark, tables_dir, ["merchant_country"])
    out = responses.join(contacts, ID).groupBy("month", "merchant_country").agg(
        F.count(F.lit(1)).alias("responses"),
        F.count_if(F.col("nps_score") >= 9).alias("promoters"),
        F.count_if(F.col("nps_score") <= 6).alias("detractors"),
    )
    nps = F.lit(100.0) * ratio(F.col("promoters") - F.col("detractors"), F.col("responses"))
    return out.withColumn("nps", nps).orderBy("month", "merchant_country")


def csat_vs_recontact(
    spark: SparkSession,
    tables_dir: str,
    month: Month = DEFAULT_MONTH,
    window_days: int = RECONTACT_WINDOW_DAYS,
) -> DataFrame:
    """Satisfaction of resolving contacts that came back within the window
    against those that did not."""
    anchors = month_anchors(spark, tables_dir, month).select(
        ID, F.coalesce(F.col("days_to_next") <= F.lit(window_days), F.lit(False)).alias("recontacted_7d")
    )
    responses = read_table(spark, tables_dir, "csat_responses", [ID, "csat_score"]).where(
        F.col("csat_score").isNotNull()
    )
    return anchors.join(responses, ID).groupBy("recontacted_7d").agg(
        F.count_distinct(ID).alias("anchors_with_response"),
        F.count(F.lit(1)).alias("responses"),
        F.avg("csat_score").alias("mean_csat"),
    ).orderBy("recontacted_7d")


def feedback_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of contacts per month and channel that received a survey response."""
    contacts = current_contacts(spark, tables_dir, [CHANNEL])
    answered = read_table(spark, tables_dir, "csat_responses", [ID]).distinct().withColumn("_answered", F.lit(True))
    out = contacts.join(answered, ID, "left").groupBy("month", CHANNEL).agg(
        F.count(F.lit(1)).alias("contacts"),
        F.count_if(F.coalesce("_answered", F.lit(False))).alias("contacts_with_response"),
    )
    return out.withColumn("coverage", ratio("contacts_with_response", "contacts")).orderBy("month", CHANNEL)


def comment_profile_by_locale(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per survey locale: responses, real free-text comments and their length in
    characters after trimming surrounding white space (Unicode spaces included)."""
    responses = read_table(spark, tables_dir, "csat_responses", ["locale", "comment"])
    trimmed = F.regexp_replace(F.col("comment"), r"^[\s\p{Z}]+|[\s\p{Z}]+$", "")
    chars = F.when(F.length(trimmed) > 0, F.length(trimmed))
    return responses.groupBy("locale").agg(
        F.count(F.lit(1)).alias("responses"),
        F.count(chars).alias("with_comment"),
        F.avg(chars).alias("mean_comment_chars"),
        F.max(chars).cast("long").alias("max_comment_chars"),
    ).orderBy("locale")



def survey_response_delay(spark: SparkSession, tables_dir: str, answer_days: int = 7) -> DataFrame:
    """How long after a contact its survey answers arrive, per contact month and channel.

    Every response row with a submission time that belongs to a current contact
    counts. The delay is the whole seconds from ``created_at`` to
    ``submitted_at``; the median and 95th percentile are exact (the value at rank
    ceil(p * n)) and reported in hours. ``before_contact`` counts answers dated
    before their contact (clock or load errors), and ``answered_within_share`` is
    the share answered from zero up to ``answer_days`` days after the contact.
    Stale answers say more about the whole support journey than about the
    contact they are attached to.
    """
    responses = read_table(spark, tables_dir, "csat_responses", [ID, "submitted_at"]).where(
        F.col("submitted_at").isNotNull()
    )
    contacts = current_contacts(spark, tables_dir, [CHANNEL, "created_at"])
    delay = F.timestamp_diff("SECOND", F.col("created_at"), F.col("submitted_at"))
    joined = responses.join(contacts, ID).select("month", CHANNEL, delay.alias("_delay"))
    q = exact_quantiles(joined, ["month", CHANNEL], "_delay", {"_p50": 0.5, "_p95": 0.95}, extras=True)
    window = F.col("_delay").between(0, answer_days * 86_400)
    counts = joined.groupBy("month", CHANNEL).agg(
        F.count_if(F.col("_delay") < 0).alias("before_contact"),
        F.count_if(window).alias("_within"),
    )
    cond = [q["month"] == counts["month"], q[CHANNEL].eqNullSafe(counts[CHANNEL])]
    out = q.join(counts, cond).select(
        q["month"],
        q[CHANNEL],
        q["measured"].alias("responses"),
        (q["_p50"] / F.lit(3600.0)).alias("median_delay_hours"),
        (q["_p95"] / F.lit(3600.0)).alias("p95_delay_hours"),
        counts["before_contact"],
        ratio(counts["_within"], q["measured"]).alias("answered_within_share"),
    )
    return out.orderBy("month", CHANNEL)


def words_of(text: Column) -> Column:
    """Distinct words of a text: runs of letters and combining marks of any script, in lower case."""
    return F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{M}]+"), F.lit(0)))


def complaint_words_by_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of survey comments per product and language, with how much more often dissatisfied merchants use them.

    ``lift`` compares the share of low-scored comments that have the word with that of the
    others. Each comment counts once for a word. Rows of a null word carry the number of
    comments through the same aggregate, so comments are read and split once.
    """
    score = F.col("csat_score")
    responses = read_table(spark, tables_dir, "csat_responses", [ID, "csat_score", "locale", "comment"]).where(
        score.isin(*LOW_SCORES, *OTHER_SCORES) & F.col("comment").isNotNull()
    )
    told = responses.select(
        ID, score.isin(*LOW_SCORES).alias("_low"), F.substring_index("locale", "-", 1).alias("language"), words_of(F.col("comment")).alias("_words")
    ).where(F.size("_words") > 0)
    contacts = current_contacts(spark, tables_dir, [PRODUCT]).select(ID, PRODUCT)
    by = (PRODUCT, "language")
    counted = (
        told.join(contacts, ID)
        .select(*by, "_low", F.explode(F.array_append("_words", F.lit(None).cast("string"))).alias("word"))
        .groupBy(*by, "word")
        .agg(F.count_if("_low").alias("low_comments"), F.count_if(~F.col("_low")).alias("other_comments"))
    )
    totals = counted.where("word is null").select(
        *[c.alias(name) for name, c in null_safe_keys(counted, by).items()], F.col("low_comments").alias("_lows"), F.col("other_comments").alias("_others")
    )
    keys = null_safe_keys(counted, by)
    shares = [ratio("low_comments", "_lows"), ratio("other_comments", "_others")]
    return counted.where("word is not null").withColumns(keys).join(totals, list(keys)).select(
        *by, "word", "low_comments", "other_comments", ratio(*shares).alias("lift")
    )
