"""Reading the CDC logs and the cost history with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakegmv import schemas as S


def table_path(root: str, table: str) -> str:
    """Location of a table under a lake root: ``<root>/<table>.parquet``."""
    return f"{root.rstrip('/')}/{table}.parquet"


def read_cdc_log(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Full scan of one log with its declared schema (never an inferred one).

    Every row is kept, exact resends and invalid rows included; validation
    happens downstream so it can be counted. Column pruning and filters placed
    after this call still reach the Parquet scan.
    """
    # Partition folders other than declared columns (say, a load-batch folder)
    # would add discovered columns; a log always carries exactly its declared ones.
    return spark.read.schema(S.SCHEMAS[table]).parquet(path).select(*S.columns(table))


def conform_source(df: DataFrame, table: str) -> DataFrame:
    """Give a DataFrame the declared columns of ``table``, in order and type.

    Missing columns become typed NULLs; extra columns are dropped. Values are
    only cast, never trimmed or case-folded.
    """
    present = set(df.columns)
    return df.select(*[
        (F.col(f.name) if f.name in present else F.lit(None)).cast(f.dataType).alias(f.name)
        for f in S.SCHEMAS[table].fields
    ])


def read_cdc_events(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Full scan of one log (or the cost history) under a lake root, with its declared schema."""
    return read_cdc_log(spark, table_path(root, table), table)


class Logs:
    """The three CDC logs of one lake root, read lazily with their declared schemas."""

    def __init__(self, purchases: DataFrame, items: DataFrame, extra: DataFrame):
        self.purchases = purchases
        self.items = items
        self.extra = extra

    @classmethod
    def read(cls, spark: SparkSession, root: str) -> "Logs":
        return cls(read_cdc_events(spark, root, S.PURCHASE),
                   read_cdc_events(spark, root, S.PRODUCT_ITEM),
                   read_cdc_events(spark, root, S.EXTRA_INFO))

    def by_table(self) -> dict[str, DataFrame]:
        return {S.PURCHASE: self.purchases, S.PRODUCT_ITEM: self.items, S.EXTRA_INFO: self.extra}
