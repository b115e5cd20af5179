"""Reports over the ticket system's log, joined to the contacts that its tickets hold."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from supportlens.plans.common import current_contacts
from supportlens.sources.tables import read_table

PRODUCT = "classification_product"


def plain(value: str) -> Column:
    """A stored spelling in lower case without surrounding spaces."""
    return F.trim(F.lower(value))


def ticket_reasons(events: DataFrame) -> DataFrame:
    """The last reason that agents gave for each ticket; of several at one time the first by code points."""
    age = F.timestamp_diff("MICROSECOND", F.col("event_at"), F.lit("2000-01-01").cast("timestamp_ntz"))
    given = events.where("reason_code is not null").groupBy("ticket_id").agg(F.min(F.struct(age.alias("age"), plain("reason_code").alias("reason"))).alias("_last"))
    return given.select("ticket_id", "_last.reason")


def repeat_contact_reasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The agents' reasons behind contacts that follow a ticket's first one, per product, most frequent first.

    ``cumulative_share`` tells how much of a product's repeat contacts the reasons down to
    this one explain. A contact counts on every ticket that it was filed under.
    """
    events = read_table(spark, tables_dir, "ticket_events", ["ticket_id", "event_at", "interaction_id", "reason_code"])
    contacts = current_contacts(spark, tables_dir, [PRODUCT]).select("interaction_id", "created_at", plain(PRODUCT).alias(PRODUCT))
    filed = events.select("ticket_id", "interaction_id").distinct().join(contacts, "interaction_id")
    first = filed.groupBy("ticket_id").agg(F.min(F.struct("created_at", "interaction_id")).alias("_first")).select("ticket_id", F.col("_first.interaction_id").alias("_first"))
    repeats = filed.join(first, "ticket_id").where("interaction_id != _first").join(ticket_reasons(events), "ticket_id", "left")
    # Counted by ticket first, so that the tickets of a common reason are never gathered.
    counts = repeats.groupBy(PRODUCT, "reason", "ticket_id").agg(F.count(F.lit(1)).alias("_n")).groupBy(PRODUCT, "reason").agg(
        F.sum("_n").alias("repeat_contacts"), F.count(F.lit(1)).alias("tickets")
    )
    of_product = Window.partitionBy(PRODUCT)  # a row per reason
    down_to_here = of_product.orderBy(F.desc("repeat_contacts")).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    total = F.sum("repeat_contacts").over(of_product)
    return counts.select(
        "*", (F.col("repeat_contacts") / total).alias("share"), (F.sum("repeat_contacts").over(down_to_here) / total).alias("cumulative_share")
    ).orderBy(PRODUCT, F.desc("repeat_contacts"), "reason")


def ticket_days(events: DataFrame) -> DataFrame:
    """Each ticket's state at the end of every day on which something happened to it.

    Gives (ticket_id, day, agent_company, is_open, since, next_day): ``since`` is when the
    ticket was last opened, ``next_day`` the day of its next event, null after the last one.
    Events are combined by day first, so a ticket has at most one row a day to put in order.
    """
    told = events.where("ticket_id is not null and event_at is not null and event_type in ('opened', 'contact', 'solved')").select(
        "ticket_id", "event_at", F.to_date("event_at").alias("day"), (F.col("event_type") == "solved").alias("solved"), "agent_company"
    )
    solved = told.where("solved").groupBy("ticket_id", "day").agg(F.max("event_at").alias("solved_at"))
    after = ~F.col("solved") & (F.col("solved_at").isNull() | (F.col("event_at") > F.col("solved_at")))
    daily = told.join(solved, ["ticket_id", "day"], "left").groupBy("ticket_id", "day").agg(
        F.max(F.struct("event_at", "solved", "agent_company")).alias("last"),
        F.min(F.when(after, F.col("event_at"))).alias("opened_at"),
        F.count("solved_at").alias("_solved"),
    )
    in_order = Window.partitionBy("ticket_id").orderBy("day")
    was_open = F.coalesce(~F.lag("last.solved").over(in_order), F.lit(False))
    marked = daily.withColumn("_start", F.when((F.col("_solved") > 0) | ~was_open, F.col("opened_at")))
    return marked.select(
        "ticket_id",
        "day",
        "last.agent_company",
        (~F.col("last.solved")).alias("is_open"),
        F.last("_start", ignorenulls=True).over(in_order).alias("since"),
        F.lead("day").over(in_order).alias("next_day"),
    )


def ticket_backlog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tickets open with each provider at the end of every day, and those of them open for more than a week.

    A ticket lies with the provider of its latest event until it is solved; a later event
    opens it again. Days and providers without open tickets have a row of zeros. Events
    without a ticket or a time are left out.
    """
    events = read_table(spark, tables_dir, "ticket_events", ["ticket_id", "event_type", "event_at", "agent_company"])
    days = ticket_days(events).where("is_open")
    counted = events.where("ticket_id is not null and event_type in ('opened', 'contact', 'solved')")
    first, last = counted.agg(F.to_date(F.min("event_at")), F.to_date(F.max("event_at"))).first()
    calendar = F.sequence(F.lit(first).cast("date"), F.lit(last).cast("date"))
    none = counted.where("event_at is not null").select("agent_company").distinct().select(F.explode(calendar).alias("day"), "agent_company", F.lit(0).alias("open"), F.lit(0).alias("old"))
    # Exactly a week after it was opened a ticket isn't over a week old yet, but it is at the end of that day.
    old_from = F.greatest("day", F.date_add(F.to_date("since"), 7))
    grows_old = F.col("next_day").isNull() | (old_from < F.col("next_day"))
    changes = days.select(
        "agent_company",
        F.explode(
            F.array(
                F.struct("day", F.lit(1).alias("open"), F.lit(0).alias("old")),
                F.struct(old_from.alias("day"), F.lit(0).alias("open"), grows_old.cast("int").alias("old")),
                F.struct(F.col("next_day").alias("day"), F.lit(-1).alias("open"), (-grows_old.cast("int")).alias("old")),
            )
        ).alias("change"),
    ).select("change.day", "agent_company", "change.open", "change.old")
    daily = none.union(changes.where(F.col("day") <= F.lit(last))).groupBy("day", "agent_company").agg(F.sum("open").alias("open"), F.sum("old").alias("old"))
    so_far = Window.partitionBy("agent_company").orderBy("day")  # a row per day
    return daily.select(
        "day", "agent_company", F.sum("open").over(so_far).alias("open_tickets"), F.sum("old").over(so_far).alias("open_over_7d")
    ).orderBy("day", "agent_company")
