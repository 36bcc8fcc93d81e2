"""Readers for the landing zone and for stored tables."""

from swaplake.sources.landing import landing_glob, read_landing
from swaplake.sources.tables import is_path, read_dataset, read_table

__all__ = ["is_path", "landing_glob", "read_dataset", "read_landing", "read_table"]
