"""Declared schemas, business keys and constraints of the marketplace tables.

The CDC logs are read with these schemas rather than with whatever a Parquet
footer says, so a writer that drifts (a FLOAT money column, a zoned
timestamp) is caught or conformed at the door. Every column is nullable on
read: validation has to see the bad rows before it can drop them.
"""

from __future__ import annotations

from pyspark.sql import types as T

PURCHASE = "purchase"
PRODUCT_ITEM = "product_item"
EXTRA_INFO = "purchase_extra_info"
TRANSACTION_COST = "order_transaction_cost_hist"
SNAPSHOT = "gmv_purchase_snapshot"

CDC_LOGS = (PURCHASE, PRODUCT_ITEM, EXTRA_INFO)
SOURCE_TABLES = (PURCHASE, PRODUCT_ITEM, EXTRA_INFO, TRANSACTION_COST)

# Purchase status literals as the marketplace writes them:
# started, approved, cancelled, refunded.
STATUS_STARTED = "INICIADA"
STATUS_APPROVED = "APROVADA"
STATUS_CANCELLED = "CANCELADA"
STATUS_REFUNDED = "REEMBOLSADA"

# Subsidiary literals: domestic and international.
SUBSIDIARY_DOMESTIC = "nacional"
SUBSIDIARY_INTERNATIONAL = "internacional"


def _struct(fields: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    PURCHASE: _struct([
        ("purchase_id", T.LongType()),
        ("buyer_id", T.LongType()),
        ("prod_item_id", T.LongType()),
        ("order_date", T.DateType()),
        ("release_date", T.DateType()),
        ("producer_id", T.LongType()),
        ("purchase_partition", T.LongType()),
        ("prod_item_partition", T.LongType()),
        ("purchase_total_value", T.DoubleType()),
        ("purchase_status", T.StringType()),
        ("transaction_datetime", T.TimestampNTZType()),
        ("transaction_date", T.DateType()),
    ]),
    PRODUCT_ITEM: _struct([
        ("prod_item_id", T.LongType()),
        ("prod_item_partition", T.LongType()),
        ("product_id", T.LongType()),
        ("item_quantity", T.IntegerType()),
        ("purchase_value", T.DoubleType()),
        ("transaction_datetime", T.TimestampNTZType()),
        ("transaction_date", T.DateType()),
    ]),
    EXTRA_INFO: _struct([
        ("purchase_id", T.LongType()),
        ("purchase_partition", T.LongType()),
        ("subsidiary", T.StringType()),
        ("transaction_datetime", T.TimestampNTZType()),
        ("transaction_date", T.DateType()),
    ]),
    TRANSACTION_COST: _struct([
        ("purchase_id", T.LongType()),
        ("purchase_partition", T.LongType()),
        ("order_transaction_cost_vat_value", T.DoubleType()),
        ("order_transaction_cost_installment_value", T.DoubleType()),
        ("order_transaction_cost_date", T.DateType()),
        ("transaction_datetime", T.TimestampNTZType()),
        ("transaction_date", T.DateType()),
    ]),
    SNAPSHOT: _struct([
        ("snapshot_date", T.DateType()),
        ("purchase_id", T.LongType()),
        ("order_date", T.DateType()),
        ("release_date", T.DateType()),
        ("purchase_status", T.StringType()),
        ("purchase_value", T.DoubleType()),
        ("subsidiary", T.StringType()),
        ("transaction_date", T.DateType()),
    ]),
}

# Business key of each CDC log: a newer event of the same key supersedes an older one.
BUSINESS_KEYS: dict[str, str] = {
    PURCHASE: "purchase_id",
    PRODUCT_ITEM: "prod_item_id",
    EXTRA_INFO: "purchase_id",
}

# Columns the table definitions declare NOT NULL.
REQUIRED_COLUMNS: dict[str, tuple[str, ...]] = {
    PURCHASE: ("purchase_id", "buyer_id", "prod_item_id", "order_date", "producer_id",
               "transaction_datetime", "transaction_date"),
    PRODUCT_ITEM: ("prod_item_id", "product_id", "item_quantity", "transaction_datetime",
                   "transaction_date"),
    EXTRA_INFO: ("purchase_id", "transaction_datetime", "transaction_date"),
    TRANSACTION_COST: ("purchase_id", "transaction_datetime", "transaction_date"),
}

# Declared primary keys, and foreign keys as (check name, referring table, column, referenced table, column).
PRIMARY_KEYS: dict[str, str] = {
    PURCHASE: "purchase_id",
    PRODUCT_ITEM: "prod_item_id",
}
FOREIGN_KEYS: tuple[tuple[str, str, str, str, str], ...] = (
    ("fk_purchase_product_item", PURCHASE, "prod_item_id", PRODUCT_ITEM, "prod_item_id"),
    ("fk_extra_info_purchase", EXTRA_INFO, "purchase_id", PURCHASE, "purchase_id"),
    ("fk_cost_purchase", TRANSACTION_COST, "purchase_id", PURCHASE, "purchase_id"),
)

ARRIVAL_TS = "transaction_datetime"
ARRIVAL_DATE = "transaction_date"

SNAPSHOT_COLUMNS: tuple[str, ...] = tuple(SCHEMAS[SNAPSHOT].fieldNames())
# Snapshot columns that break ties between rows a rerun stored for one date.
SNAPSHOT_TIEBREAK: tuple[str, ...] = ("order_date", "release_date", "purchase_status",
                                      "purchase_value", "subsidiary", "transaction_date")

# Column order of the assembled purchase state.
STATE_COLUMNS: tuple[str, ...] = (
    "purchase_id", "buyer_id", "prod_item_id", "producer_id", "order_date", "release_date",
    "purchase_status", "product_id", "item_quantity", "purchase_value", "subsidiary",
)


def columns(table: str) -> list[str]:
    return SCHEMAS[table].fieldNames()


def tiebreak_columns(table: str) -> list[str]:
    """Columns after the arrival timestamp that order two events of one key, in table order."""
    key = BUSINESS_KEYS[table]
    return [c for c in columns(table) if c not in (key, ARRIVAL_TS)]


# Table and column comments of the snapshot history, declared with the table.
SNAPSHOT_TABLE_COMMENT = ("What every run knew about the purchases that count in GMV. A run adds its rows and "
                          "leaves those of earlier runs alone, so any past report can be computed again.")
SNAPSHOT_COLUMN_COMMENTS: dict[str, str] = {
    "snapshot_date": "Last day of events that the run had seen.",
    "purchase_id": "Joins to the purchase log. Occurs once in each run that stored the purchase.",
    "order_date": "Day that the purchase counts towards in GMV reports.",
    "release_date": "Day the money was released. Without one, a purchase is not in GMV.",
    "purchase_status": "Newest status the run had seen. Only APROVADA counts.",
    "purchase_value": "BRL with cents. NULL while the item had not arrived.",
    "subsidiary": "Newest subsidiary the run had seen, nacional or internacional.",
    "transaction_date": "Copy of order_date that names the storage folder.",
}
