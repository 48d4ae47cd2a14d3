"""Reading the input tables.

A table folder holds one Parquet dataset per table, named after the table.
Tables are read with their declared schemas, so every report sees the same
types whatever wrote the files.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tallyline import schemas


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Reads table ``name`` below ``root`` with its declared schema."""
    path = f"{root.rstrip('/')}/{name}.parquet"
    schema = schemas.INPUTS.get(name)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)


@dataclass(frozen=True)
class Tables:
    """Lazy handles on the input tables of one folder."""

    spark: SparkSession
    root: str

    def _read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    @property
    def requests(self) -> DataFrame:
        return self._read("deposit_requests")

    @property
    def owners(self) -> DataFrame:
        return self._read("wallet_owners")

    @property
    def ledger(self) -> DataFrame:
        return self._read("wallet_ledger")

    @property
    def approvals(self) -> DataFrame:
        return self._read("limit_approvals")

    @property
    def topups(self) -> DataFrame:
        return self._read("limit_topups")

    @property
    def bank_rows(self) -> DataFrame:
        return self._read("bank_mis_rows")

    @property
    def statement(self) -> DataFrame:
        return self._read("bank_statement_lines")

    @property
    def settlement_items(self) -> DataFrame:
        return self._read("bank_settlement_items")

    @property
    def bank_resends(self) -> DataFrame:
        return self._read("bank_mis_resends")
