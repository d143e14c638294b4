"""Structured Streaming jobs that keep tables up to date as files arrive.

Each job takes a streaming DataFrame, such as one from ``read_feed``, and a dedicated output
directory, and returns the started query. Arbitrarily late data is accepted, so no watermark could
evict state from Spark's state store. Each job therefore keeps its state in its own tables.
"""

from crewledger.streaming.audit import audit_changes, audit_summary
from crewledger.streaming.denials import count_denials, hourly_denials
from crewledger.streaming.feeds import read_feed
from crewledger.streaming.headcount import current_headcounts, track_headcount
from crewledger.streaming.loads import (
    current_records,
    ingest_sheet,
    keep_lookups,
    line_destinations,
    lookup_usage,
    upsert_records,
)

__all__ = [
    "audit_changes",
    "audit_summary",
    "count_denials",
    "current_headcounts",
    "current_records",
    "hourly_denials",
    "ingest_sheet",
    "keep_lookups",
    "line_destinations",
    "lookup_usage",
    "read_feed",
    "track_headcount",
    "upsert_records",
]
