"""Write small landing trees for tests."""

from __future__ import annotations

import json
import os


def write_file(root: str, network: str, day: str, batch: str, name: str, payload, mtime: float | None = None) -> str:
    path = os.path.join(root, network, f"txn_date={day}", batch, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as fh:
        json.dump(payload, fh)
    if mtime is not None:
        os.utime(path, (mtime, mtime))
    return path


# Made-up swap records for the tests, covering every branch of the silver rules.
GOLDEN_A = [
    {"id": 1, "customer_id": 10, "date": 1698451200, "market_execution_json": {
        "source_amount": 1000, "destination_amount": 990,
        "pool": {"split_swaps": [{"swap_route": [{"pool_id": 11}, {"pool_id": 12}]}, {"swap_route": [{"pool_id": 21}]}],
                 "protocol_fees": [{"token": "AAA", "amount": 30}, {"token": "ZZZ", "amount": 1}]}}},
    {"id": 2, "customer_id": 10, "date": 1698454800, "market_execution_json": {
        "protocol_fees": [{"token": "BBB", "amount": "7"}],
        "hybrid": {"SplitSwapResults": [{"order_book_filled_order_ids": [501, 502]}, {"order_book_filled_order_ids": []}]}}},
    {"id": 3, "customer_id": 20, "date": 1698458400, "market_execution_json": {
        "protocol_fees": [{"token": "BBB", "amount": 9}],
        "pool": {"split_swaps": [{"swap_route": [{"pool_id": 31}]}], "protocol_fees": [{"token": "AAA", "amount": 5}]},
        "hybrid": {"SplitSwapResults": [{"order_book_filled_order_ids": [601]}, {"order_book_filled_order_ids": [602]}]}}},
    {"id": 4, "customer_id": 20, "date": 1698462000, "market_execution_json": {
        "protocol_fees": [{"token": "BBB", "amount": 2}]}},
    {"id": 5, "customer_id": 30, "date": 1698465600, "market_execution_json": {
        "protocol_fees": [{"token": "BBB", "amount": 4}], "pool": {"split_swaps": [], "protocol_fees": []}}},
    {"id": 6, "customer_id": 30, "date": 1698469200, "market_execution_json": {
        "protocol_fees": [{"token": "BBB", "amount": 6}], "pool": {}}},
    {"id": 7, "customer_id": 40, "date": None, "market_execution_json": None},
]

GOLDEN_B = {"id": 1, "customer_id": 10, "date": 1698537600, "market_execution_json": {
    "pool": {"split_swaps": [{"swap_route": []}, {"swap_route": [{"pool_id": 41}]}],
             "protocol_fees": [{"token": "CCC", "amount": 8}]}}}


def golden_tree(base: str) -> str:
    root = os.path.join(base, "unstructured_data")
    write_file(root, "net_a", "2023-10-28", "0", "a.json", GOLDEN_A)
    write_file(root, "net_b", "2023-10-28", "0", "b.json", GOLDEN_B)
    return root
