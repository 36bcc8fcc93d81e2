"""Columns derived from the ``market_execution_json`` payload of a swap.

The payload is a struct with an optional ``pool`` branch (split swaps routed
through liquidity pools) and an optional ``hybrid`` branch (order-book fills).
The rules below are the silver table's definitions:

* plan and fee test ``pool`` first, the swap count tests ``hybrid`` first;
* only the first hop of a route, the first fill of a result and the first fee
  of the chosen fee list are kept;
* an empty ``pool`` object counts as present.

Field paths are written outside lambdas (``m.pool.split_swaps.swap_route``)
so that Parquet nested-column pruning reads only the leaves they use.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PAYLOAD = "market_execution_json"

# A whole number in the signed 64-bit range, surrounding white space allowed.
_WHOLE = r"^\s*([+-]?[0-9]+)\s*$"


def payload(name: str = PAYLOAD) -> Column:
    return F.col(name)


def transaction_time(date: Column | None = None) -> Column:
    """Epoch seconds to an exact timestamp instant (no local-time detour)."""
    return F.timestamp_seconds(F.col("date") if date is None else date)


def execution_plan(m: Column | None = None) -> Column:
    """'pool' when the pool branch is present (even empty), else 'order_book'."""
    m = payload() if m is None else m
    return F.when(m["pool"].isNotNull(), F.lit("pool")).otherwise(F.lit("order_book"))


def first_hop_pools(m: Column | None = None) -> Column:
    """Pool of the first hop of each split swap, in order; NULL for an empty route."""
    m = payload() if m is None else m
    routes = m["pool"]["split_swaps"]["swap_route"]
    return F.transform(routes, lambda r: F.get(r, 0)["pool_id"])


def first_order_fills(m: Column | None = None) -> Column:
    """First filled order id of each hybrid split result; NULL for an empty fill list."""
    m = payload() if m is None else m
    fills = m["hybrid"]["SplitSwapResults"]["order_book_filled_order_ids"]
    return F.transform(fills, lambda o: F.get(o, 0))


def fee_list(m: Column | None = None) -> Column:
    """The pool's fee list when the pool branch is present, else the top-level list.

    This is not a coalesce: a pool branch without fees yields no fee even if
    top-level fees exist.
    """
    m = payload() if m is None else m
    return F.when(m["pool"].isNotNull(), m["pool"]["protocol_fees"]).otherwise(m["protocol_fees"])


def first_fee(m: Column | None = None) -> Column:
    return F.get(fee_list(m), 0)


def protocol_fee_token(m: Column | None = None) -> Column:
    """Token of the first fee, exactly as written."""
    return first_fee(m)["token"]


def whole_amount(text: Column) -> Column:
    """Amount text as a BIGINT; NULL for fractions, exponents, words and overflow."""
    digits = F.regexp_extract(text, _WHOLE, 1)
    return F.when(digits != "", digits.try_cast("bigint"))


def is_bad_amount(text: Column) -> Column:
    """True when an amount is present but is not a whole 64-bit number."""
    return text.isNotNull() & whole_amount(text).isNull()


def protocol_fee_amount(m: Column | None = None) -> Column:
    """Amount of the first fee, parsed as a whole 64-bit number (see `whole_amount`)."""
    return whole_amount(first_fee(m)["amount"])


def swap_count(m: Column | None = None) -> Column:
    """Number of hybrid results if the hybrid branch is present, else of pool split swaps.

    NULL (never -1) when the chosen list is NULL.
    """
    m = payload() if m is None else m
    return F.when(
        m["hybrid"].isNotNull(), F.array_size(m["hybrid"]["SplitSwapResults"])
    ).otherwise(F.array_size(m["pool"]["split_swaps"]))
