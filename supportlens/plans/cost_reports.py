"""Cost and workload reports: what one contact costs in each channel or provider,
and how handling and response times are distributed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from supportlens.config import (
    CAP_QUANTILE,
    CHANNEL_CONCURRENCY,
    CONCURRENCY_RANGE,
    DEFAULT_MONTH,
    MIN_DEMAND_SHARE,
    MONTHLY_BUDGET_EUR,
    RECONTACT_WINDOW_DAYS,
    RESPONSE_TARGET_SECONDS,
)
from supportlens.functions.ratios import is_true, ratio
from supportlens.operators.cost import (
    HANDLING,
    allocate,
    capped_channel_totals,
    channel_allocation,
    concurrency_of,
    exact_caps,
    measured_contacts,
    provider_allocation,
    with_caps,
)
from supportlens.operators.quantiles import approx_quantiles, exact_quantiles
from supportlens.operators.recontact import recontact_rates, resolving_anchors
from supportlens.operators.threads import THREAD_KEYS, with_next_contact, with_thread_gaps
from supportlens.plans.common import Month, current_contacts, month_anchors, month_contacts
from supportlens.sources.ingest import write_table
from supportlens.sources.tables import Tables

CHANNEL = "interaction_channel"
COMPANY = "agent_company"
PRODUCT = "classification_product"


def channel_cost_allocation(
    spark: SparkSession,
    tables_dir: str,
    month: Month = DEFAULT_MONTH,
    budget: float = MONTHLY_BUDGET_EUR,
    quantile: float = CAP_QUANTILE,
) -> DataFrame:
    """Split the month's budget over channels by capped, concurrency-adjusted
    handling hours, and give the cost per measured contact."""
    contacts = month_contacts(spark, tables_dir, month, [CHANNEL, HANDLING])
    out = channel_allocation(measured_contacts(contacts), budget=budget, quantile=quantile)
    return out.orderBy("month", F.desc("cost_per_interaction"), CHANNEL)


def channel_cost_allocation_all_months(
    spark: SparkSession,
    tables_dir: str,
    budget: float = MONTHLY_BUDGET_EUR,
    quantile: float = CAP_QUANTILE,
) -> DataFrame:
    """The channel allocation for every month, each with its own caps and budget."""
    contacts = current_contacts(spark, tables_dir, [CHANNEL, HANDLING])
    out = channel_allocation(measured_contacts(contacts), budget=budget, quantile=quantile)
    return out.orderBy("month", F.desc("cost_per_interaction"), CHANNEL)


def channel_cost_allocation_approx(
    spark: SparkSession,
    tables_dir: str,
    month: Month = DEFAULT_MONTH,
    budget: float = MONTHLY_BUDGET_EUR,
    quantile: float = CAP_QUANTILE,
) -> DataFrame:
    """The channel allocation with an approximate cap, for months too large for
    an exact percentile."""
    contacts = month_contacts(spark, tables_dir, month, [CHANNEL, HANDLING])
    out = channel_allocation(measured_contacts(contacts), budget=budget, quantile=quantile, exact=False)
    return out.orderBy("month", F.desc("cost_per_interaction"), CHANNEL)


def provider_cost_allocation(
    spark: SparkSession,
    tables_dir: str,
    month: Month = DEFAULT_MONTH,
    budget: float = MONTHLY_BUDGET_EUR,
    quantile: float = CAP_QUANTILE,
) -> DataFrame:
    """Split the month's budget over providers by their contacts' capped,
    concurrency-adjusted handling hours."""
    contacts = month_contacts(spark, tables_dir, month, [CHANNEL, COMPANY, HANDLING])
    out = provider_allocation(measured_contacts(contacts), budget=budget, quantile=quantile)
    return out.orderBy("month", F.desc("cost_per_interaction"), COMPANY)


def channel_concurrency_sensitivity(
    spark: SparkSession,
    tables_dir: str,
    month: Month = DEFAULT_MONTH,
    channel: str = "chat",
    values: tuple[float, ...] = CONCURRENCY_RANGE,
    budget: float = MONTHLY_BUDGET_EUR,
    quantile: float = CAP_QUANTILE,
) -> DataFrame:
    """The channel budget allocation recomputed for each assumed concurrency of
    one channel (chat by default); other channels keep their configured values.

    Shows how far each channel's cost per contact rests on the concurrency
    assumption. Capped totals are computed once; each assumed value only
    re-weights the few per-channel rows, so the range costs nothing extra per
    contact.
    """
    if not values or any(v <= 0 for v in values):
        raise ValueError("concurrency values must be positive")
    contacts = month_contacts(spark, tables_dir, month, [CHANNEL, HANDLING])
    totals = capped_channel_totals(measured_contacts(contacts), quantile=quantile)
    tried = totals.withColumn("assumed_concurrency", F.explode(F.array(*[F.lit(float(v)) for v in values])))
    conc = F.when(F.col(CHANNEL) == F.lit(channel), F.col("assumed_concurrency")).otherwise(concurrency_of(F.col(CHANNEL)))
    hours = tried.withColumn("eff_agent_hours", F.col("total_handling_sec") / F.lit(3600.0) / conc)
    total = F.sum("eff_agent_hours").over(Window.partitionBy("month", "assumed_concurrency"))
    out = hours.withColumn("share_of_eff_hours", ratio(F.col("eff_agent_hours"), total))
    out = out.withColumn("allocated_cost", F.col("share_of_eff_hours") * F.lit(float(budget)))
    out = out.withColumn("cost_per_interaction", ratio("allocated_cost", "interactions"))
    return out.select(
        "month", "assumed_concurrency", CHANNEL, "interactions", "total_handling_sec", "eff_agent_hours",
        "share_of_eff_hours", "allocated_cost", "cost_per_interaction",
    ).orderBy("month", "assumed_concurrency", CHANNEL)


def handling_time_caps(spark: SparkSession, tables_dir: str, quantile: float = CAP_QUANTILE) -> DataFrame:
    """The exact p95 handling time per month and channel, the cap used for cost."""
    contacts = current_contacts(spark, tables_dir, [CHANNEL, HANDLING]).where(F.col(HANDLING).isNotNull())
    q = exact_quantiles(contacts, ["month", CHANNEL], HANDLING, {"p95_handling_time": quantile})
    return q.select("month", CHANNEL, "measured", "p95_handling_time").orderBy("month", CHANNEL)


def capped_handling_times(
    spark: SparkSession,
    tables_dir: str,
    month: Month = DEFAULT_MONTH,
    quantile: float = CAP_QUANTILE,
) -> DataFrame:
    """Every measured contact of the month with its channel's cap and capped time.

    The cap table has one row per channel; the join to it is left to adaptive
    execution, which broadcasts it once its real size is known.
    """
    contacts = measured_contacts(month_contacts(spark, tables_dir, month, [CHANNEL, HANDLING]))
    caps = exact_quantiles(contacts, [CHANNEL], HANDLING, {"p95_cap": quantile}, extras=False)
    h = F.col(HANDLING)
    joined = contacts.join(caps, CHANNEL, "inner")
    return joined.select(
        "interaction_id",
        CHANNEL,
        h.alias("handling_time"),
        "p95_cap",
        F.least(h, F.col("p95_cap")).alias("handling_time_capped"),
        (h > F.col("p95_cap")).alias("was_capped"),
    )


def handling_time_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per channel over all history: mean handling time, minimum, the 20th to
    80th percentiles and maximum (exact ranks, no interpolation)."""
    contacts = current_contacts(spark, tables_dir, [CHANNEL, HANDLING])
    probs = {"ht_p20": 0.2, "ht_p40": 0.4, "ht_p60": 0.6, "ht_p80": 0.8}
    q = exact_quantiles(contacts, [CHANNEL], HANDLING, probs)
    return q.select(
        CHANNEL,
        ratio("value_sum", "measured").alias("avg_handling_sec"),
        F.col("value_min").alias("ht_min"),
        *probs,
        F.col("value_max").alias("ht_max"),
    ).orderBy(CHANNEL)


def response_time_sla(
    spark: SparkSession,
    tables_dir: str,
    month: Month = DEFAULT_MONTH,
    target_seconds: float = RESPONSE_TARGET_SECONDS,
) -> DataFrame:
    """Per channel: mean, median and p95 first-response time, and the share of
    measured contacts answered within the target."""
    value = "interaction_response_time"
    contacts = month_contacts(spark, tables_dir, month, [CHANNEL, value])
    q = exact_quantiles(contacts, [CHANNEL], value, {"median_response_sec": 0.5, "p95_response_sec": 0.95})
    within = contacts.groupBy(CHANNEL).agg(F.count_if(F.col(value) <= F.lit(target_seconds)).alias("_within"))
    cond = [q[CHANNEL].eqNullSafe(within[CHANNEL])]
    joined = q.join(within, cond, "inner").select(q["*"], within["_within"])
    return joined.select(
        CHANNEL,
        "measured",
        ratio("value_sum", "measured").alias("mean_response_sec"),
        "median_response_sec",
        "p95_response_sec",
        ratio("_within", "measured").alias("within_target_share"),
    ).orderBy(CHANNEL)


def approx_handling_time_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, p90, p95 and p99 handling time per month and channel
    from mergeable quantile sketches."""
    contacts = current_contacts(spark, tables_dir, [CHANNEL, HANDLING]).where(F.col(HANDLING).isNotNull())
    probs = {"p50": 0.5, "p90": 0.9, "p95": 0.95, "p99": 0.99}
    return approx_quantiles(contacts, ["month", CHANNEL], HANDLING, probs, accuracy).orderBy("month", CHANNEL)


def agent_handling_time_quantiles(
    spark: SparkSession,
    tables_dir: str,
    month: Month = DEFAULT_MONTH,
) -> DataFrame:
    """Per provider and agent for the month: exact median and 95th-percentile
    handling time beside the provider's own, and the agent's p95 over the
    provider's, to find agents whose long tails drive the capped cost.

    Quantiles are the value at rank ceil(p * n) over non-null handling times; a
    null agent id or provider is a group of its own. Both levels use the two-pass
    exact quantile, so a provider holding most contacts is never ranked in one task.
    """
    contacts = month_contacts(spark, tables_dir, month, [COMPANY, "agent_id", HANDLING]).where(
        F.col(HANDLING).isNotNull()
    )
    probs = {"median_handling_sec": 0.5, "p95_handling_sec": 0.95}
    agents = exact_quantiles(contacts, [COMPANY, "agent_id"], HANDLING, probs)
    provider = exact_quantiles(
        contacts, [COMPANY], HANDLING, {"provider_median_sec": 0.5, "provider_p95_sec": 0.95}, extras=False
    )
    joined = agents.join(provider, agents[COMPANY].eqNullSafe(provider[COMPANY]))
    return joined.select(
        agents[COMPANY],
        agents["agent_id"],
        agents["measured"].alias("contacts_measured"),
        "median_handling_sec",
        "p95_handling_sec",
        "provider_median_sec",
        "provider_p95_sec",
        ratio(F.col("p95_handling_sec"), F.col("provider_p95_sec")).alias("p95_vs_provider"),
    ).orderBy(COMPANY, "agent_id")


def agent_daily_workload(
    spark: SparkSession,
    tables_dir: str,
    month: Month = DEFAULT_MONTH,
) -> DataFrame:
    """Per agent and day of the month: contacts, handled seconds and
    concurrency-adjusted agent hours (no cap)."""
    contacts = month_contacts(spark, tables_dir, month, ["agent_id", CHANNEL, HANDLING])
    h = F.col(HANDLING)
    return contacts.groupBy("agent_id", F.col("created_day").alias("day")).agg(
        F.count(F.lit(1)).alias("contacts"),
        F.coalesce(F.sum(h), F.lit(0.0)).alias("handled_sec"),
        F.coalesce(F.sum(h / F.lit(3600.0) / concurrency_of(F.col(CHANNEL), CHANNEL_CONCURRENCY)), F.lit(0.0)).alias(
            "eff_hours"
        ),
    )


def _null_safe_join(left: DataFrame, right: DataFrame, key: str, how: str = "left") -> DataFrame:
    """Join small per-key tables where a null key is a value of its own."""
    r = right.withColumnRenamed(key, "_rk")
    return left.join(r, left[key].eqNullSafe(r["_rk"]), how).drop("_rk")


def _scorecard(
    spark: SparkSession,
    tables_dir: str,
    key: str,
    month: Month,
    window_days: int,
    budget: float,
    min_share: float,
) -> DataFrame:
    contacts = month_contacts(spark, tables_dir, month, [CHANNEL, COMPANY, HANDLING])
    demand = contacts.groupBy(key).agg(F.count(F.lit(1)).alias("contacts"))
    demand = demand.withColumn("demand_share", ratio(F.col("contacts"), F.sum("contacts").over(Window.partitionBy())))
    anchors = month_anchors(spark, tables_dir, month, [key])
    rates = recontact_rates(anchors, [key], (window_days,)).select(
        key, "anchors", f"recontacted_{window_days}d", F.col(f"rate_{window_days}d").alias("rate_7d")
    )
    measured = measured_contacts(contacts)
    if key == CHANNEL:
        cost = channel_allocation(measured, budget=budget).select(key, "interactions", "cost_per_interaction")
    else:
        cost = provider_allocation(measured, budget=budget).select(key, "interactions", "cost_per_interaction")
    card = _null_safe_join(_null_safe_join(demand, rates, key), cost, key)
    everyone = Window.partitionBy()
    overall_rate = ratio(F.sum(f"recontacted_{window_days}d").over(everyone), F.sum("anchors").over(everyone))
    overall_cost = ratio(F.lit(float(budget)), F.sum("interactions").over(everyone))
    card = card.withColumns({"_overall_rate": overall_rate, "_overall_cost": overall_cost})
    rate, cost_pi = F.col("rate_7d"), F.col("cost_per_interaction")
    favour = (rate <= F.col("_overall_rate")) & (cost_pi <= F.col("_overall_cost")) & (
        F.col("demand_share") >= F.lit(min_share)
    )
    redesign = (rate > F.col("_overall_rate")) & (cost_pi > F.col("_overall_cost"))
    label = F.when(favour, "favour").when(redesign, "redesign").otherwise("monitor")
    return card.select(key, "contacts", "demand_share", "rate_7d", "cost_per_interaction", label.alias("label")).orderBy(
        key
    )


def channel_scorecard(
    spark: SparkSession,
    tables_dir: str,
    month: Month = DEFAULT_MONTH,
    window_days: int = RECONTACT_WINDOW_DAYS,
    budget: float = MONTHLY_BUDGET_EUR,
    min_share: float = MIN_DEMAND_SHARE,
) -> DataFrame:
    """Quality, demand and cost per channel with a favour, monitor or redesign label."""
    return _scorecard(spark, tables_dir, CHANNEL, month, window_days, budget, min_share)


def provider_scorecard(
    spark: SparkSession,
    tables_dir: str,
    month: Month = DEFAULT_MONTH,
    window_days: int = RECONTACT_WINDOW_DAYS,
    budget: float = MONTHLY_BUDGET_EUR,
    min_share: float = MIN_DEMAND_SHARE,
) -> DataFrame:
    """Quality, demand and cost per support provider with the same labels."""
    return _scorecard(spark, tables_dir, COMPANY, month, window_days, budget, min_share)


def recontact_cost_by_product(
    spark: SparkSession,
    tables_dir: str,
    month: Month = DEFAULT_MONTH,
    budget: float = MONTHLY_BUDGET_EUR,
    window_days: int = RECONTACT_WINDOW_DAYS,
    quantile: float = CAP_QUANTILE,
) -> DataFrame:
    """What contacts cost per product that come back within the window after a resolving contact.

    Each contact is found from the one before it in its thread, which carries the next
    contact's channel and handling time. Costs follow the capped hours of measured
    contacts; others cost nothing.
    """
    contacts = month_contacts(spark, tables_dir, month, [*THREAD_KEYS, CHANNEL, HANDLING, "is_resolving_interaction"])
    followed = resolving_anchors(with_next_contact(contacts, [CHANNEL, HANDLING])).where(F.col("days_to_next") <= window_days)
    returns = followed.select(PRODUCT, F.col(f"next_{CHANNEL}").alias(CHANNEL), F.col(f"next_{HANDLING}").alias(HANDLING), F.lit(True).alias("_return"))
    both = contacts.select(PRODUCT, CHANNEL, HANDLING, F.lit(False).alias("_return")).unionByName(returns)
    counts = both.groupBy(PRODUCT, CHANNEL, HANDLING, "_return").agg(F.count(F.lit(1)).alias("_n"))
    caps = exact_caps(measured_contacts(contacts), [CHANNEL], quantile=quantile).withColumnRenamed(CHANNEL, "_channel")
    seconds = F.least(F.col(HANDLING), F.col("_cap")) * F.col("_n")
    hours = F.when(F.col(HANDLING).isNotNull() & F.col(CHANNEL).isNotNull(), seconds / 3600.0 / concurrency_of(F.col(CHANNEL)))
    sums = counts.join(caps, F.col(CHANNEL) == F.col("_channel"), "left").withColumn("_hours", hours).groupBy(PRODUCT).agg(
        F.sum(F.when(~F.col("_return"), F.col("_n"))).alias("contacts"),
        F.coalesce(F.sum(F.when(F.col("_return"), F.col("_n"))), F.lit(0).cast("long")).alias("returns"),
        F.sum(F.when(~F.col("_return"), F.col("_hours"))).alias("_all"),
        F.sum(F.when(F.col("_return"), F.col("_hours"))).alias("_back"),
    )
    total = F.sum("_all").over(Window.partitionBy())  # a row per product

    def cost(of: str) -> Column:
        return F.when(F.col(of).isNull(), F.lit(0.0)).otherwise(ratio(F.col(of) * budget, F.col("_total")))

    return (
        sums.withColumn("_total", total)
        .select(PRODUCT, "contacts", "returns", cost("_all").alias("cost"), cost("_back").alias("return_cost"))
        .withColumn("return_cost_share", ratio("return_cost", "cost"))
        .orderBy(F.desc("return_cost"), PRODUCT)
    )


MART_KEYS = ("month", "merchant_country", CHANNEL, COMPANY, PRODUCT)


def mart_figures(sequenced: DataFrame, budget: float = MONTHLY_BUDGET_EUR, window_days: int = RECONTACT_WINDOW_DAYS, quantile: float = CAP_QUANTILE) -> DataFrame:
    """Figures per month, country, channel, provider and product that can all be added up.

    ``sequenced`` are contacts with the day of their thread's next contact, over all
    history or a month; a next contact in a later month doesn't count.
    """
    in_month = F.trunc("next_created_date", "month") == F.col("month")
    came_back = in_month & (F.datediff("next_created_date", "created_day") <= window_days)
    flag = is_true("is_resolving_interaction")
    counts = sequenced.groupBy(*MART_KEYS, HANDLING).agg(
        F.count(F.lit(1)).alias("_n"), F.count_if(flag).alias("_resolving"), F.count_if(flag & came_back).alias("_recontacted")
    )
    caps = exact_caps(measured_contacts(sequenced), ["month", CHANNEL], quantile=quantile).select(F.col("month").alias("_month"), F.col(CHANNEL).alias("_channel"), "_cap")
    measured = F.col(HANDLING).isNotNull() & F.col(CHANNEL).isNotNull()
    hours = F.least(F.col(HANDLING), F.col("_cap")) * F.col("_n") / 3600.0 / concurrency_of(F.col(CHANNEL))
    none = F.lit(0).cast("long")
    summed = counts.join(caps, (F.col("month") == F.col("_month")) & (F.col(CHANNEL) == F.col("_channel")), "left").groupBy(*MART_KEYS).agg(
        F.sum("_n").alias("contacts"),
        F.sum("_resolving").alias("resolving_contacts"),
        F.sum("_recontacted").alias("recontacted_7d"),
        F.coalesce(F.sum(F.when(measured, F.col("_n"))), none).alias("measured_contacts"),
        F.coalesce(F.sum(F.when(measured, hours)), F.lit(0.0)).alias("eff_agent_hours"),
    )
    total = F.sum("eff_agent_hours").over(Window.partitionBy("month"))  # a row for each combination of keys
    return summed.withColumn("allocated_cost", ratio(F.col("eff_agent_hours") * budget, total))


def performance_mart(spark: SparkSession, tables_dir: Tables, sequenced: DataFrame | None = None, output_dir: str | None = None) -> DataFrame:
    """One table of monthly figures from which every channel, country, provider and product view can be summed.

    ``tables_dir`` may name a folder, a catalogue table or a DataFrame of contacts. Contacts
    that already carry ``next_created_date`` can be given as ``sequenced`` and are not
    ordered again. With ``output_dir`` the figures are also written there, by month.
    """
    if sequenced is None:
        columns = [*THREAD_KEYS, *MART_KEYS[1:], HANDLING, "is_resolving_interaction"]
        sequenced = with_thread_gaps(current_contacts(spark, tables_dir, list(dict.fromkeys(columns))))
    figures = mart_figures(sequenced)
    if output_dir is None:
        return figures
    write_table(figures, output_dir, ["month"], whole=True)
    return spark.read.schema(figures.schema).parquet(output_dir).select(*figures.columns)


def channel_strategy(
    spark: SparkSession,
    tables_dir: str,
    month: Month = DEFAULT_MONTH,
    budget: float = MONTHLY_BUDGET_EUR,
    quantile: float = CAP_QUANTILE,
    window_days: int = RECONTACT_WINDOW_DAYS,
) -> DataFrame:
    """What it costs each channel to settle an issue for good, per merchant country and product.

    ``lasting`` counts contacts flagged as resolving after which the merchant doesn't come
    back on the product within ``window_days``. ``is_cheapest`` marks the channels with a
    country and product's lowest cost per lasting resolution. Spellings of channels and
    products that differ in case or outer spaces count as one.
    """
    plain = {name: F.trim(F.lower(name)) for name in (CHANNEL, PRODUCT)}
    columns = [*THREAD_KEYS, CHANNEL, HANDLING, "merchant_country", "is_resolving_interaction"]
    contacts = with_thread_gaps(month_contacts(spark, tables_dir, month, columns).withColumns(plain))
    lasting = is_true("is_resolving_interaction") & ~F.coalesce(F.col("days_to_next") <= window_days, F.lit(False))
    measured = measured_contacts(contacts).withColumn("_lasting", lasting.cast("int"))

    groups = ["merchant_country", PRODUCT, CHANNEL]
    # Equal times are counted before they meet their channel's cap.
    counts = measured.groupBy(*groups, HANDLING).agg(F.count(F.lit(1)).alias("_n"), F.sum("_lasting").alias("_lasting"))
    seconds = F.sum(F.least(F.col(HANDLING), F.col("_cap")) * F.col("_n"))
    totals = with_caps(counts, exact_caps(measured, [CHANNEL], quantile=quantile), [CHANNEL]).groupBy(*groups).agg(
        F.sum("_n").alias("contacts"), F.sum("_lasting").alias("lasting"), seconds.alias("_seconds")
    )
    hours = totals.withColumns({"eff_agent_hours": F.col("_seconds") / 3600.0 / concurrency_of(F.col(CHANNEL)), "period": F.lit(0)})
    priced = allocate(hours, "period", contacts_col="contacts", budget=budget).withColumn("cost_per_lasting", ratio("allocated_cost", "lasting"))
    lowest = F.min("cost_per_lasting").over(Window.partitionBy("merchant_country", PRODUCT))  # a row per channel
    return priced.select(
        *groups,
        "contacts",
        "lasting",
        F.col("allocated_cost").alias("cost"),
        "cost_per_lasting",
        F.coalesce(F.col("cost_per_lasting") == lowest, F.lit(False)).alias("is_cheapest"),
    ).orderBy(*groups)
