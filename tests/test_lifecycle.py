"""Status paths and waits with answers worked out by hand. All events here are made up for the tests."""

from __future__ import annotations

import datetime as dt

from lakegmv.plans import lifecycle as L
from tests.support import assert_same_rows, spark_rows
from tests.test_semantics import approved, extra, items, purchases

D = dt.date


def at(day, hour=0):
    return dt.datetime(2023, 1, day, hour)


def test_forbidden_steps_are_numbered_among_all_steps(spark):
    refunded_and_back = [approved(1, at(1), status="INICIADA"), approved(1, at(2)), approved(1, at(2)), approved(1, at(3), status="REEMBOLSADA"),
                         approved(1, at(5)), approved(1, at(3), status="REEMBOLSADA"), approved(1, at(4), order=None, status="CANCELADA")]
    # At one instant, REEMBOLSADA counts as newer than APROVADA, so this purchase ends refunded.
    tied = [approved(2, at(1), status="REEMBOLSADA"), approved(2, at(1))]
    spelled = [approved(3, at(1)), approved(3, at(2), status="aprovada"), approved(3, at(3))]
    late_start = [approved(4, at(1)), approved(4, at(2), status="INICIADA"), approved(5, at(1), status="CANCELADA")]
    events = refunded_and_back + tied + spelled + late_start
    want = [(1, 3, "REEMBOLSADA", "APROVADA", at(5)), (3, 1, "APROVADA", "aprovada", at(2)), (3, 2, "aprovada", "APROVADA", at(3)),
            (4, 1, "APROVADA", "INICIADA", at(2))]
    for order in (events, events[::-1]):
        assert_same_rows(spark_rows(L.status_path_violations(purchases(spark, order))), want)
    assert L.status_path_violations(purchases(spark, tied), allowed={}).count() == 1


def test_waits_count_those_still_waiting(spark):
    """Five purchases of the 1st: items came after 2, 2 and 4 days, one is awaited for 9 days; one began on the 7th and waits for 3."""
    p = purchases(spark, [approved(k, at(1)) for k in (1, 2, 3, 4)] + [approved(5, at(7)), approved(1, at(8))])
    i = items(spark, [dict(prod_item_id=1000 + k, purchase_value=v, transaction_datetime=at(d))
                      for k, v, d in ((1, 5.0, 3), (1, 5.0, 3), (2, 5.0, 3), (3, 0.0, 2), (3, 5.0, 5), (4, None, 2))])
    x = extra(spark, [dict(purchase_id=k, subsidiary=s, transaction_datetime=at(d))
                      for k, s, d in ((1, "nacional", 1), (2, None, 1), (2, "nacional", 2), (5, "nacional", 3), (9, "nacional", 10))])
    item = [("product_item", 2, 5, 2, 0, 0.6), ("product_item", 3, 3, 0, 1, 0.6), ("product_item", 4, 2, 1, 0, 0.3),
            ("product_item", 9, 1, 0, 1, 0.3)]
    subsidiary = [("purchase_extra_info", 0, 5, 2, 0, 0.6), ("purchase_extra_info", 1, 3, 1, 0, 0.4), ("purchase_extra_info", 9, 2, 0, 2, 0.4)]
    assert_same_rows(spark_rows(L.pending_wait_profile(p, i, x)), item + subsidiary)
    early = L.pending_wait_profile(p, i, x, D(2023, 1, 2)).where("source_table = 'product_item'")
    assert_same_rows(spark_rows(early), [("product_item", 1, 4, 0, 4, 1.0)])
