"""Deliveries of semicolon-separated files: nothing changes on the way, and a faulty one replaces nothing."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from uptake.plans import build
from uptake.sources import sinks
from uptake.sources.delimited import DELIVERY_FILES, read_delimited, write_delimited
from uptake.sources.raw import RAW_SCHEMAS, RAW_TABLES, read_raw

# Made-up texts that are hard to keep apart in a delimited file.
TEXTS = [None, "", " ", "?", "a;b", 'say "x"', '"', "two\nlines", "back\\slash", '\\"', " padded ", "é;"]


def test_stored_tables_equal_those_delivered(spark, odd_dir, tmp_path):
    cards = spark.createDataFrame([(k, None, text, "950101") for k, text in enumerate(TEXTS * 2)], RAW_SCHEMAS["card"])
    sent = {name: cards if name == "card" else read_raw(spark, odd_dir, name) for name in RAW_TABLES}
    for name, df in sent.items():
        write_delimited(df.select(*reversed(df.columns)), f"{tmp_path}/in/{DELIVERY_FILES[name]}")
    report = {r.table_name: (r.rows, r.null_values) for r in build.load_delivered_files(spark, f"{tmp_path}/in", f"{tmp_path}/out").collect()}
    for name, df in sent.items():
        stored = sinks.read_table(spark, f"{tmp_path}/out", name)
        assert stored.exceptAll(df).isEmpty() and df.exceptAll(stored).isEmpty(), name
        assert report[name][0] == df.count()
    assert report["card"] == (len(TEXTS) * 2, len(TEXTS) * 2 + 2)


@pytest.mark.parametrize("split_bytes", [7, 64, 1000])
@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_many_tasks_read_one_file(spark, tmp_path, split_bytes, line_end):
    """Texts with line breaks, some longer than a split, come back whole wherever the file is cut."""
    r = random.Random(split_bytes)
    texts = [r.choice(TEXTS[3:] + ["\n", "\n\n;\n", "a\r\nb", 'q"\n"' * 20, "plain"]) for _ in range(50)]
    quoted = lambda x: '"' + x.replace('"', '""') + '"'
    lines = ["id;text;n", *[f"{k};{quoted(x)};{k}" for k, x in enumerate(texts)]]
    (tmp_path / "texts.csv").write_bytes("".join(x + line_end for x in lines).encode())
    schema = T.StructType().add("n", "integer").add("text", "string").add("id", "long")
    usual = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
    try:
        found = read_delimited(spark, str(tmp_path / "texts.csv"), schema=schema).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", usual)
    assert sorted(map(tuple, found)) == [(k, x, k) for k, x in enumerate(texts)]


def test_files_without_line_breaks_in_texts_are_split(spark, tmp_path):
    (tmp_path / "texts.csv").write_text("id;text\n" + "".join(f'{k};"a;""{k}"""\n' for k in range(500)))
    usual = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", 1000)
    try:
        found = read_delimited(spark, str(tmp_path / "texts.csv"), schema=T.StructType().add("id", "integer").add("text", "string"))
        assert found.select(F.spark_partition_id()).distinct().count() > 5
        assert sorted(map(tuple, found.collect())) == [(k, f'a;"{k}"') for k in range(500)]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", usual)


@pytest.mark.parametrize("faulty", ["disp_id;client_id;account_id\n1;2;3\n", "disp_id;client_id;account_id;type\n1;2;3;x\n1;2;3.5;x\n"])
def test_faulty_deliveries_leave_all_tables_alone(spark, tmp_path, faulty):
    (tmp_path / "client.csv").write_text("client_id;birth_number;district_id\n1;;3\n")
    (tmp_path / "disp.csv").write_text("type;disp_id;client_id;account_id;more\n;1;2;3;4\n")
    load = lambda: build.load_delivered_files(spark, str(tmp_path), f"{tmp_path}/out", ["client", "disp"])
    assert sorted(map(tuple, load().collect())) == [("client", 1, 1), ("disp", 1, 1)]
    (tmp_path / "client.csv").write_text("client_id;birth_number;district_id\n7;7;7\n")
    (tmp_path / "disp.csv").write_text(faulty)
    with pytest.raises(Exception, match="column (type|account_id)"):
        load()
    assert [tuple(r) for r in sinks.read_table(spark, f"{tmp_path}/out", "client").collect()] == [(1, None, 3)]
