"""Declared schemas of the support tables.

Readers compare what the files carry against these declarations and fail on a
mismatch instead of silently reading nulls or coercing values.
"""

from __future__ import annotations

from pyspark.sql import types as T

INTERACTIONS = T.StructType(
    [
        T.StructField("interaction_id", T.LongType()),
        T.StructField("merchant_code", T.StringType()),
        T.StructField("agent_id", T.StringType()),
        T.StructField("agent_company", T.StringType()),
        T.StructField("merchant_country", T.StringType()),
        T.StructField("mcc_group", T.StringType()),
        T.StructField("interaction_channel", T.StringType()),
        T.StructField("classification_product", T.StringType()),
        T.StructField("created_at", T.TimestampNTZType()),
        T.StructField("is_resolving_interaction", T.BooleanType()),
        T.StructField("interaction_response_time", T.DoubleType()),
        T.StructField("interaction_handling_time", T.DoubleType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
    ]
)

AGENTS = T.StructType(
    [
        T.StructField("agent_id", T.StringType()),
        T.StructField("agent_company", T.StringType()),
        T.StructField("home_channel", T.StringType()),
        T.StructField("desk_country", T.StringType()),
        T.StructField("active_from", T.DateType()),
        T.StructField("active_to", T.DateType()),
    ]
)

CSAT_RESPONSES = T.StructType(
    [
        T.StructField("response_id", T.LongType()),
        T.StructField("interaction_id", T.LongType()),
        T.StructField("submitted_at", T.TimestampNTZType()),
        T.StructField("csat_score", T.IntegerType()),
        T.StructField("nps_score", T.IntegerType()),
        T.StructField("locale", T.StringType()),
        T.StructField("comment", T.StringType()),
    ]
)

FOLLOWUP_LINKS = T.StructType(
    [
        T.StructField("interaction_id", T.LongType()),
        T.StructField("original_interaction_id", T.LongType()),
        T.StructField("link_source", T.StringType()),
        T.StructField("linked_at", T.TimestampNTZType()),
    ]
)

TICKET_EVENTS = T.StructType(
    [
        T.StructField("ticket_id", T.LongType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("event_at", T.TimestampNTZType()),
        T.StructField("interaction_id", T.LongType()),
        T.StructField("agent_company", T.StringType()),
        T.StructField("reason_code", T.StringType()),
    ]
)

DECLARED = {
    "interactions": INTERACTIONS,
    "agents": AGENTS,
    "csat_responses": CSAT_RESPONSES,
    "followup_links": FOLLOWUP_LINKS,
    "ticket_events": TICKET_EVENTS,
}

# Stored contact columns other than the key and the load time; they identify a
# delivered version of a contact.
CONTACT_ATTRIBUTES = tuple(
    f.name for f in INTERACTIONS.fields if f.name not in ("interaction_id", "loaded_at")
)
