"""The clock-driven run against a brute-force Python evaluation of the same rules."""

from __future__ import annotations

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq

from lakegmv import schemas as S
from lakegmv.plans import snapshot as Sn
from lakegmv.sources import cdc
from tests.conftest import data_root
from tests.support import assert_same_rows, spark_rows


def _rows(table: str) -> list[dict]:
    return pq.read_table(cdc.table_path(f"{data_root()}/sf0.001", table)).to_pylist()


def _valid(table: str, r: dict) -> bool:
    if table == S.PURCHASE:
        return all(r[c] is not None for c in ("purchase_id", "order_date", "purchase_status"))
    if table == S.PRODUCT_ITEM:
        return r["prod_item_id"] is not None and r["purchase_value"] is not None and r["purchase_value"] > 0
    return r["purchase_id"] is not None


def _newest(table: str, now: dt.datetime) -> dict:
    """Newest valid event per key: greatest timestamp, then other columns descending, NULL lowest."""
    order = [S.ARRIVAL_TS] + S.tiebreak_columns(table)

    def rank(r):
        return tuple((r[c] is not None, r[c] if r[c] is not None else 0) for c in order)

    best: dict = {}
    for r in _rows(table):
        if r[S.ARRIVAL_TS] > now or not _valid(table, r):
            continue
        key = r[S.BUSINESS_KEYS[table]]
        if key not in best or rank(r) > rank(best[key]):
            best[key] = r
    return best


def _half_up(v):
    return None if v is None else float(Decimal(repr(v)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))


def test_clock_run_matches_brute_force(spark):
    now = dt.datetime(2021, 6, 30, 6, 0, 0)
    purchases, items, extra = (_newest(t, now) for t in S.CDC_LOGS)
    expected = []
    for pid, p in purchases.items():
        sub = extra.get(pid, {}).get("subsidiary")
        if p["release_date"] is None or p["purchase_status"] != "APROVADA" or sub is None:
            continue
        value = items.get(p["prod_item_id"], {}).get("purchase_value")
        expected.append((now.date() - dt.timedelta(days=1), pid, p["order_date"], p["release_date"],
                         p["purchase_status"], _half_up(value), sub, p["order_date"]))
    logs = cdc.Logs.read(spark, f"{data_root()}/sf0.001")
    got = Sn.clock_snapshot(logs.purchases, logs.items, logs.extra, now)
    assert expected
    assert_same_rows(spark_rows(got), expected)
