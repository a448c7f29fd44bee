"""Fragments for the reference SQL kept beside each job.

The reference SQL states, in plain DuckDB SQL over the raw tables, what a
job returns.  Tests run it and compare with the Spark result.
"""

from __future__ import annotations


def date10(expr: str) -> str:
    """First ten characters as yyyy-MM-dd, else NULL."""
    head = f"substr({expr}, 1, 10)"
    return (f"(CASE WHEN regexp_matches({head}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$') "
            f"THEN try_strptime({head}, '%Y-%m-%d')::DATE END)")


def score(expr: str, default: str = "NULL") -> str:
    return (f"(CASE {expr} WHEN 'Outstanding' THEN 4 WHEN 'Good' THEN 3 "
            f"WHEN 'Requires improvement' THEN 2 WHEN 'Inadequate' THEN 1 ELSE {default} END)")


def utc_date(expr: str) -> str:
    return f"(({expr}) AT TIME ZONE 'UTC')::DATE"


LATEST_LOCATIONS = """latest AS (
    SELECT * FROM location_snapshots
    QUALIFY row_number() OVER (PARTITION BY locationId ORDER BY ingestion_timestamp DESC) = 1
)"""

LATEST_INCIDENTS = """incidents AS (
    SELECT * FROM incident_log
    QUALIFY row_number() OVER (PARTITION BY incident_id ORDER BY reported_at DESC) = 1
)"""
