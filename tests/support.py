"""Helpers shared by the tests: a DuckDB connection over raw tables and a row comparison."""

from __future__ import annotations

import functools
import math
import tempfile

import duckdb

from uptake.plans.models import Models

MODELS = (
    "stg_accounts", "stg_clients", "stg_dispositions", "stg_transactions", "stg_loans", "stg_cards", "stg_districts",
    "stg_orders", "int_account_owner", "int_account_transactions", "int_account_cards", "feat_transaction_aggregates",
    "feat_account_demographics", "feat_account_products", "mart_loan_propensity", "mart_funnel",
)
RAW = ("account", "client", "disp", "trans", "loan", "card", "district", "order_")


def duck_over(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in RAW:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


@functools.cache
def _written_models(spark, data_dir: str) -> str:
    folder = tempfile.mkdtemp(prefix="models-")
    models = Models.at(spark, data_dir)
    for name in MODELS:
        getattr(models, name).write.parquet(f"{folder}/{name}")
    return folder


def duck_models(spark, data_dir: str) -> duckdb.DuckDBPyConnection:
    """The raw tables and, under their names, the models built from them."""
    con = duck_over(data_dir)
    for name in MODELS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{_written_models(spark, data_dir)}/{name}/*.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "isoformat"):
        return v.isoformat()[:10]
    return v


def rows_of(df) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def assert_same_rows(spark_df, duck_rel, rel_tol: float = 1e-9):
    """Spark and DuckDB results hold the same rows (order ignored, doubles close)."""
    cols = spark_df.columns
    got = rows_of(spark_df)
    want = [tuple(_norm(v) for v in r) for r in duck_rel.fetchall()]
    assert len(got) == len(want), f"{len(got)} rows vs {len(want)}"

    def key(r):
        return tuple((v is None, str(type(v)), v if not isinstance(v, float) else round(v, 6)) for v in r)

    got.sort(key=key)
    want.sort(key=key)
    for a, b in zip(got, want):
        for c, x, y in zip(cols, a, b):
            if isinstance(x, list) and isinstance(y, list):
                assert len(x) == len(y), (c, a, b)
                for u, v in zip(x, y):
                    assert (u is None and v is None) or math.isclose(u, v, rel_tol=rel_tol, abs_tol=1e-9), (c, a, b)
            elif isinstance(x, float) or isinstance(y, float):
                assert x is not None and y is not None or x is y, (c, a, b)
                if x is not None:
                    assert math.isclose(x, y, rel_tol=rel_tol, abs_tol=1e-9), (c, a, b)
            else:
                assert x == y, (c, a, b)
