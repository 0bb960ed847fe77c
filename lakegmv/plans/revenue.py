"""Revenue rankings: producers and products by revenue of paid purchases.

Revenue is not GMV. A purchase counts once its payment is released, whatever
its status (a refunded sale still counts), dated by its release date, and it is
matched to its item on both the item id and the lake partition. Inputs are
current-state tables: the newest valid purchase and item events. Sums are not
rounded.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakegmv import schemas as S
from lakegmv.functions.dates import release_year, year_bounds
from lakegmv.functions.money import EXACT_PRECISION, EXACT_SCALE
from lakegmv.operators.topn import rank_in_bands, top_k, top_n_per_group
from lakegmv.plans.state import latest_events


def exact_sum(col: str):
    """Unrounded revenue sum, exact and order-independent, returned as DOUBLE."""
    return F.sum(F.col(col).cast(f"decimal({EXACT_PRECISION},{EXACT_SCALE})")).cast("double")


def paid_purchases(purchases: DataFrame) -> DataFrame:
    """Purchases whose payment was released, whatever their status."""
    return purchases.where(F.col("release_date").isNotNull())


def released_in_year(purchases: DataFrame, year: int) -> DataFrame:
    """Purchases released between 1 January and 31 December of ``year``.

    Written as a date range rather than ``year(release_date) = n``: a range
    compares the column directly and can reach a Parquet scan wherever the
    input is raw data. On current versions it correctly stays above the
    deduplication.
    """
    first, last = year_bounds(year)
    return purchases.where(F.col("release_date").between(F.lit(first), F.lit(last)))


def current_purchases(purchases: DataFrame, cutoff: str | dt.date | None = None) -> DataFrame:
    return latest_events(purchases, S.PURCHASE, cutoff)


def current_items(items: DataFrame, cutoff: str | dt.date | None = None) -> DataFrame:
    return latest_events(items, S.PRODUCT_ITEM, cutoff)


def join_revenue_items(purchases: DataFrame, items: DataFrame) -> DataFrame:
    """Inner join on item id and lake partition; a NULL partition on either side matches nothing.

    The item id is the join key and the partition equality a condition on
    the matched pair, so the current items keep the item-id partitioning their
    deduplication produced and only the purchases move.
    """
    p = purchases.select("purchase_id", "producer_id", "prod_item_id", "prod_item_partition",
                         "release_date", "purchase_status")
    i = items.select(F.col("prod_item_id").alias("_item_id"), F.col("prod_item_partition").alias("_item_partition"),
                     "product_id", "purchase_value")
    same_partition = F.coalesce(F.col("prod_item_partition") == F.col("_item_partition"), F.lit(False))
    matched = p.join(i, (F.col("prod_item_id") == F.col("_item_id")) & same_partition, "inner")
    return matched.drop("_item_id", "_item_partition")


def revenue_lines(purchases: DataFrame, items: DataFrame) -> DataFrame:
    """One line per paid current purchase matched to its current item; value unrounded."""
    lines = join_revenue_items(paid_purchases(current_purchases(purchases)), current_items(items))
    return lines.select("purchase_id", "producer_id", "product_id", "release_date", "purchase_status",
                        "purchase_value")


def revenue_by_producer(lines: DataFrame) -> DataFrame:
    """Total revenue and line count per producer (partial aggregation absorbs a dominant producer)."""
    return lines.groupBy("producer_id").agg(exact_sum("purchase_value").alias("total_revenue"),
                                            F.count(F.lit(1)).alias("lines"))


def revenue_by_producer_product(lines: DataFrame) -> DataFrame:
    """Total revenue and line count per (producer, product)."""
    return (lines.groupBy("producer_id", "product_id")
            .agg(exact_sum("purchase_value").alias("total_revenue"), F.count(F.lit(1)).alias("lines")))


def producer_revenue_by_year(lines: DataFrame) -> DataFrame:
    """Revenue per producer and release year, ranked within the year (ties by producer id)."""
    yearly = (lines.groupBy("producer_id", release_year("release_date").alias("release_year"))
              .agg(exact_sum("purchase_value").alias("total_revenue")))
    return rank_in_bands(yearly, "release_year", "total_revenue", "producer_id", "rank_in_year")


def top_producers(purchases: DataFrame, items: DataFrame, year: int = 2021, k: int = 50) -> DataFrame:
    """The ``k`` producers with the highest revenue from purchases released in ``year``."""
    paid = released_in_year(paid_purchases(current_purchases(purchases)), year)
    totals = revenue_by_producer(join_revenue_items(paid, current_items(items)))
    return top_k(totals.select("producer_id", "total_revenue"), "total_revenue", k, "producer_id")


def top_products_per_producer(purchases: DataFrame, items: DataFrame, n: int = 2) -> DataFrame:
    """Each producer's ``n`` highest-revenue products over all years, ties by product id."""
    totals = revenue_by_producer_product(revenue_lines(purchases, items))
    best = top_n_per_group(totals, "producer_id", "total_revenue", n, "product_id", rank_col="_rank")
    return best.orderBy("producer_id", "_rank").select("producer_id", "product_id", "total_revenue")


def paid_purchases_in_year(purchases: DataFrame, year: int = 2021) -> DataFrame:
    """Current purchases released in ``year``, whatever their status, all twelve columns."""
    return released_in_year(paid_purchases(current_purchases(purchases)), year)


__all__ = [
    "current_items", "current_purchases", "join_revenue_items", "paid_purchases", "paid_purchases_in_year",
    "producer_revenue_by_year", "released_in_year", "revenue_by_producer", "revenue_by_producer_product",
    "revenue_lines", "top_producers", "top_products_per_producer",
]
