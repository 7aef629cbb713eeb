"""Readers for the raw inputs and the sparse new-record format."""

from panelval.sources.tables import (
    read_table, read_raw_deals, read_raw_stats, read_salary_caps, read_team_codes,
    read_new_records, table_path, files_fingerprint,
)
from panelval.sources.records import expand_records

__all__ = [
    "read_table", "read_raw_deals", "read_raw_stats", "read_salary_caps",
    "read_team_codes", "read_new_records", "table_path", "files_fingerprint", "expand_records",
]
