"""Small hand-built support tables written as Parquet for tests.

All merchants, agents and values here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq

INTERACTION_SCHEMA = pa.schema(
    [
        ("interaction_id", pa.int64()),
        ("merchant_code", pa.string()),
        ("agent_id", pa.string()),
        ("agent_company", pa.string()),
        ("merchant_country", pa.string()),
        ("mcc_group", pa.string()),
        ("interaction_channel", pa.string()),
        ("classification_product", pa.string()),
        ("created_at", pa.timestamp("us")),
        ("is_resolving_interaction", pa.bool_()),
        ("interaction_response_time", pa.float64()),
        ("interaction_handling_time", pa.float64()),
        ("loaded_at", pa.timestamp("us")),
    ]
)
AGENT_SCHEMA = pa.schema(
    [
        ("agent_id", pa.string()),
        ("agent_company", pa.string()),
        ("home_channel", pa.string()),
        ("desk_country", pa.string()),
        ("active_from", pa.date32()),
        ("active_to", pa.date32()),
    ]
)
CSAT_SCHEMA = pa.schema(
    [
        ("response_id", pa.int64()),
        ("interaction_id", pa.int64()),
        ("submitted_at", pa.timestamp("us")),
        ("csat_score", pa.int32()),
        ("nps_score", pa.int32()),
        ("locale", pa.string()),
        ("comment", pa.string()),
    ]
)
LINK_SCHEMA = pa.schema(
    [
        ("interaction_id", pa.int64()),
        ("original_interaction_id", pa.int64()),
        ("link_source", pa.string()),
        ("linked_at", pa.timestamp("us")),
    ]
)

# (id, merchant, company, country, mcc, channel, product, created_at, resolving, response, handling)
HAND_WORKED = [
    (1, "M1", 1, "NL", "retail", "call", "hardware", "2024-11-29 10:00:00", True, 10, 300),
    (2, "M1", 1, "NL", "retail", "call", "hardware", "2024-12-01 15:00:00", True, 20, 600),
    (3, "M1", 2, "NL", "retail", "chat", "hardware", "2024-12-01 09:00:00", False, 5, 900),
    (4, "M1", 2, "NL", "retail", "email", "hardware", "2024-12-03 08:00:00", True, 3600, 1200),
    (5, "M1", 3, "NL", "retail", "chat", "hardware", "2024-12-10 20:00:00", True, 15, 1800),
    (6, "M1", 1, "NL", "retail", "call", "hardware", "2024-12-18 12:00:00", True, 30, 900),
    (7, "M1", 2, "NL", "retail", "email", "banking", "2024-12-04 12:00:00", True, 7200, 2400),
    (8, "M2", 3, "BE", "food", "chat", "profile", "2024-12-02 12:00:00", True, 10, 1500),
    (9, "M2", 1, "BE", None, "call", "profile", "2024-12-05 12:00:00", None, 40, 300),
    (10, "M2", 2, "BE", "food", "email", "profile", "2024-12-30 12:00:00", True, 1800, 5400),
    (11, "M2", 2, "BE", "food", "email", "profile", "2025-01-01 00:00:00", True, 900, 600),
    (12, "M3", 1, "BE", None, "call", "misc", "2024-12-01 00:00:00", True, 25, 1800),
    (13, "M3", 3, "BE", None, "chat", "misc", "2024-12-31 23:59:59", False, None, None),
    (14, None, 3, "IE", None, "chat", "misc", "2024-12-06 12:00:00", True, 20, 1200),
    (15, None, 3, "IE", None, None, "misc", "2024-12-20 12:00:00", True, 60, 500),
    (16, "M4", 1, "CH", "retail", "chat", "banking", "2024-07-15 12:00:00", True, None, None),
]


def interaction_frame(rows) -> pd.DataFrame:
    out = []
    for r in rows:
        (i, merchant, company, country, mcc, channel, product, created, resolving, response, handling) = r
        created_at = dt.datetime.fromisoformat(created)
        out.append(
            {
                "interaction_id": i,
                "merchant_code": merchant,
                "agent_id": "A1",
                "agent_company": None if company is None else f"COMPANY_{company}",
                "merchant_country": country,
                "mcc_group": mcc,
                "interaction_channel": channel,
                "classification_product": product,
                "created_at": created_at,
                "is_resolving_interaction": resolving,
                "interaction_response_time": None if response is None else float(response),
                "interaction_handling_time": None if handling is None else float(handling),
                "loaded_at": created_at + dt.timedelta(hours=1),
            }
        )
    return pd.DataFrame(out, columns=INTERACTION_SCHEMA.names)


def write_tables(folder: Path, interactions: pd.DataFrame, agents=None, csat=None, links=None) -> str:
    folder.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pandas(interactions, schema=INTERACTION_SCHEMA, preserve_index=False), folder / "interactions.parquet")
    for name, frame, schema in (
        ("agents", agents, AGENT_SCHEMA),
        ("csat_responses", csat, CSAT_SCHEMA),
        ("followup_links", links, LINK_SCHEMA),
    ):
        frame = frame if frame is not None else pd.DataFrame(columns=schema.names)
        pq.write_table(pa.Table.from_pandas(frame, schema=schema, preserve_index=False), folder / f"{name}.parquet")
    return str(folder)
