"""Column expressions over landed swap records, all built from Spark built-ins."""

from swaplake.functions.execution import (
    execution_plan,
    fee_list,
    first_hop_pools,
    first_order_fills,
    protocol_fee_amount,
    protocol_fee_token,
    swap_count,
    transaction_time,
    whole_amount,
)
from swaplake.functions.lineage import explicit_file_name, path_day, path_network
from swaplake.functions.time import utc_day, utc_hour

__all__ = [
    "execution_plan",
    "explicit_file_name",
    "fee_list",
    "first_hop_pools",
    "first_order_fills",
    "path_day",
    "path_network",
    "protocol_fee_amount",
    "protocol_fee_token",
    "swap_count",
    "transaction_time",
    "utc_day",
    "utc_hour",
    "whole_amount",
]
