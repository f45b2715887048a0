"""The order stream when rows arrive late, on built rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from orderlens.functions.text import title_case
from orderlens.sources.tables import ORDER_FEED
from orderlens.streaming import orders


def test_earlier_rows_that_arrive_later_replace_what_was_counted(spark, scratch):
    # Orders made up for the test; the last batch brings the first loads of 1 and 2.
    alias = spark.createDataFrame([("b", "B")], "raw_name string, company string")
    batches = [[(1, 9, "a", 5.0), (2, 8, "a", 7.0), (None, 7, "b", 1.0)],
               [(1, 9, "a", 5.0), (2, 10, "b", 9.0)],
               [(1, 2, "b", 4.0), (2, 3, None, None), (3, 4, "a", 2.0), (1, 5, "a", 3.0)]]
    for i, rows in enumerate(batches):
        known = {"order_id": "long", "ingest_seq": "long", "company": "string",
                 "order_value": "double"}
        feed = spark.createDataFrame(rows, ", ".join(f"{c} {t}" for c, t in known.items()))
        feed.select(*[(F.col(f.name) if f.name in known else F.lit(None)).cast(f.dataType)
                      .alias(f.name) for f in ORDER_FEED]).write.parquet(f"{scratch}/in/{i}")
        orders.run_order_stream(spark, f"{scratch}/in/*", alias, f"{scratch}/out")
    kept = orders.read_stream_orders(spark, f"{scratch}/out").collect()
    assert {(r.order_id, r.company, r.order_value) for r in kept} == {
        (1, "B", 4.0), (2, None, None), (3, "a", 2.0), (None, "B", 1.0)}
    kpis = orders.read_company_kpis(spark, f"{scratch}/out").collect()
    assert {(r.company, r.orders, r.revenue) for r in kpis if r.company} == {
        ("a", 1, 2.0), ("B", 2, 5.0)}
    # No task runs Python for each order.
    assert "Python" not in orders.earliest_rows(feed)._jdf.queryExecution().toString()
    # The rows of a batch are shuffled by order once: for their choice and the join.
    batch = spark.read.parquet(f"{scratch}/in/0").withColumn("batch_id", F.lit(0))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    plan = orders.changed_orders(orders.earliest_rows(batch), batch)._jdf.queryExecution()
    assert plan.executedPlan().toString().count("Exchange hashpartitioning") == 2
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_title_case_of_plain_and_other_names(spark):
    names = {"new  DELHI ": "New  Delhi ", "": "", "delhi/ncr": "Delhi/Ncr", "ab\ncd": "Ab\nCd",
             "mal d'kota": "Mal D'Kota", "éCOLE x": "École X", None: None}
    df = spark.createDataFrame([(n,) for n in names], "name string")
    assert {r.name: r.out for r in df.select("name", title_case(F.col("name")).alias("out"))
            .collect()} == names
