"""Validation rules of the CDC logs, as column predicates.

An event that fails its log's rule never takes part in deduplication, so an
invalid newer event can never hide the last valid one. The rules are listed in
the order they are checked; the first one a row breaks is its reject reason.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lakegmv import schemas as S

def _rules(table: str) -> tuple[tuple[str, Column], ...]:
    """Per log: (reason, predicate TRUE when the row breaks the rule), in checking order."""
    if table == S.PURCHASE:
        return (
            ("purchase_id_null", F.col("purchase_id").isNull()),
            ("order_date_null", F.col("order_date").isNull()),
            ("purchase_status_null", F.col("purchase_status").isNull()),
        )
    if table == S.PRODUCT_ITEM:
        return (
            ("prod_item_id_null", F.col("prod_item_id").isNull()),
            ("purchase_value_null", F.col("purchase_value").isNull()),
            ("purchase_value_not_positive", F.col("purchase_value") <= 0),
        )
    if table == S.EXTRA_INFO:
        return (("purchase_id_null", F.col("purchase_id").isNull()),)
    raise ValueError(f"no validation rules for {table}")


def is_valid(table: str) -> Column:
    """TRUE for an event fit for processing. Never NULL, so it also counts cleanly."""
    if table == S.PURCHASE:
        return (F.col("purchase_id").isNotNull() & F.col("order_date").isNotNull()
                & F.col("purchase_status").isNotNull())
    if table == S.PRODUCT_ITEM:
        # purchase_value > 0 is NULL for a NULL value; the explicit test keeps the predicate boolean.
        return (F.col("prod_item_id").isNotNull() & F.col("purchase_value").isNotNull()
                & (F.col("purchase_value") > 0))
    if table == S.EXTRA_INFO:
        return F.col("purchase_id").isNotNull()
    raise ValueError(f"no validation rules for {table}")


def reject_reason(table: str) -> Column:
    """Name of the first rule the row breaks, or NULL for a valid row."""
    expr = None
    for reason, broken in reversed(_rules(table)):
        expr = F.when(broken, F.lit(reason)) if expr is None else F.when(broken, F.lit(reason)).otherwise(expr)
    return expr


def gmv_eligible(statuses: tuple[str, ...] = (S.STATUS_APPROVED,)) -> Column:
    """Counts toward GMV: payment released, status exactly approved, subsidiary known.

    Status is compared exactly, so ``aprovada`` or ``APROVADA `` is not approved.
    The item value is not tested: an eligible purchase whose item is still
    missing is counted but adds nothing to the sum.
    """
    status_ok = (F.col("purchase_status") == statuses[0]) if len(statuses) == 1 \
        else F.col("purchase_status").isin(*statuses)
    return (F.col("release_date").isNotNull() & F.coalesce(status_ok, F.lit(False))
            & F.col("subsidiary").isNotNull())


def exclusion_reason() -> Column:
    """First GMV rule a purchase state fails, or NULL when it is eligible."""
    return (F.when(F.col("release_date").isNull(), F.lit("not_released"))
            .when(~F.coalesce(F.col("purchase_status") == S.STATUS_APPROVED, F.lit(False)),
                  F.lit("status_not_approved"))
            .when(F.col("subsidiary").isNull(), F.lit("subsidiary_missing")))
