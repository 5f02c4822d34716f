"""The eight raw bank extracts: declared schemas and readers.

Raw tables are read with declared types and bound to columns by name. Nothing is
cleaned here: repeated deliveries, odd casing and '?' markers are kept, because the
staging layer and the data checks decide what to do with them.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

RAW_TABLES = ("account", "client", "disp", "trans", "loan", "card", "district", "order_")

_L, _S, _D = T.LongType(), T.StringType(), T.DoubleType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


RAW_SCHEMAS: dict[str, T.StructType] = {
    "account": _schema(("account_id", _L), ("district_id", _L), ("frequency", _S), ("date", _L)),
    "client": _schema(("client_id", _L), ("birth_number", _L), ("district_id", _L)),
    "disp": _schema(("disp_id", _L), ("client_id", _L), ("account_id", _L), ("type", _S)),
    "trans": _schema(
        ("trans_id", _L), ("account_id", _L), ("date", _L), ("type", _S), ("operation", _S),
        ("amount", _D), ("balance", _D), ("k_symbol", _S), ("bank", _S), ("account", _L),
    ),
    "loan": _schema(
        ("loan_id", _L), ("account_id", _L), ("date", _L), ("amount", _D),
        ("duration", _L), ("payments", _D), ("status", _S),
    ),
    "card": _schema(("card_id", _L), ("disp_id", _L), ("type", _S), ("issued", _S)),
    "district": _schema(("a1", _L), *[(f"a{i}", _S) for i in range(2, 17)]),
    "order_": _schema(
        ("order_id", _L), ("account_id", _L), ("bank_to", _S), ("account_to", _L),
        ("amount", _D), ("k_symbol", _S),
    ),
}


def table_path(base_dir: str, name: str) -> str:
    """Location of a stored table `name` under `base_dir`."""
    return os.path.join(base_dir, f"{name}.parquet")


def read_raw(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one raw table from Parquet with its declared schema, columns bound by name.

    Parquet columns are matched by name, so a file with a different column order or
    extra columns still reads into the declared layout.
    """
    schema = RAW_SCHEMAS[name]
    return spark.read.schema(schema).parquet(table_path(base_dir, name)).select(*schema.names)


class RawTables:
    """Lazy accessor for the raw tables of one data folder.

    `tables.trans` reads `trans` on first use; every reader is a plain scan, so
    Catalyst prunes columns and pushes filters into it.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir
        self._cache: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_raw(self.spark, self.base_dir, name)
        return self._cache[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name in RAW_SCHEMAS:
            return self[name]
        raise AttributeError(name)

    @classmethod
    def of(cls, frames: dict[str, DataFrame]) -> "RawTables":
        """Wrap DataFrames that are already loaded (e.g. built in memory)."""
        obj = cls.__new__(cls)
        obj.spark = next(iter(frames.values())).sparkSession
        obj.base_dir = None
        obj._cache = dict(frames)
        return obj
