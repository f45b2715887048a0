"""The data-quality profile against counts in plain SQL."""

from __future__ import annotations

import os

import duckdb

from orderlens.plans import quality


def test_profile_counts_every_column(spark, odd_dir):
    got = {(r.table_name, r.column_name, r.metric): r.value
           for r in quality.dq_report_from(spark, odd_dir).collect()}
    for table in quality.PROFILED_TABLES:
        path = os.path.join(odd_dir, f"{table}.parquet")
        rows = duckdb.from_parquet(path)
        assert got[table, "", "rows"] == rows.count("*").fetchall()[0][0]
        for column in rows.columns:
            nulls, distinct = duckdb.sql(
                f"SELECT count(*) - count({column}), count(DISTINCT {column}) "
                f"FROM '{path}'").fetchall()[0]
            assert got[table, column, "nulls"] == nulls, (table, column)
            assert got[table, column, "distinct"] == distinct, (table, column)
    filled = {column: value for (table, column, metric), value in got.items()
              if metric == "filled"}
    assert filled["order_value"] == duckdb.sql(f"""
        SELECT count(*) - count(order_value) FROM (
            SELECT * FROM '{odd_dir}/order_feed.parquet' QUALIFY row_number() OVER (
                PARTITION BY order_id ORDER BY ingest_seq) = 1)""").fetchall()[0][0]
