"""Lineage parsed from a landed file's path.

Landed files sit at ``<root>/<anchor>/<network>/txn_date=<day>/<batch>/<name>.json``.
Both extractors return ``''`` rather than NULL when the path does not have
the expected shape, so a bad path is visible as an empty partition value.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

LANDING_ANCHOR = "unstructured_data"


def path_network(path: Column | str, anchor: str = LANDING_ANCHOR) -> Column:
    """Shortest text between ``<anchor>/`` and the next ``/txn_date``; '' if none."""
    return F.regexp_extract(_col(path), re.escape(anchor) + "/(.*?)/txn_date", 1)


def path_day(path: Column | str) -> Column:
    """Digits and dashes right after the first ``txn_date=``; '' if none.

    The value is kept as text and is not checked to be a calendar date.
    """
    return F.regexp_extract(_col(path), "txn_date=([0-9-]*)", 1)


def explicit_file_name(path: Column | str, segment: int = 4) -> Column:
    """Element ``segment`` (zero-based) of the path split on '/', NULL past the end."""
    return F.get(F.split(_col(path), "/"), segment)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c
