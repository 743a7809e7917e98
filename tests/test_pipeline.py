"""The four programs chained without a broker: log -> topic folder -> scorer -> exports -> dashboard."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from cartlens.config import LOG_FIELDS
from cartlens.plans import live
from cartlens.plans.event_log import log_events, score_event_log
from cartlens.plans.tables import shop_events
from cartlens.schemas import SCORED
from cartlens.streaming import jobs


def test_producer_scorer_dashboard_end_to_end(spark, sf0001):
    base = tempfile.mkdtemp(prefix="cartlens-pipeline-", dir="/tmp")
    log_csv = os.path.join(base, "log")
    shop_events(spark, sf0001).orderBy("log_line").select(*LOG_FIELDS).coalesce(1).write.option(
        "header", "true"
    ).option("escape", '"').csv(log_csv)

    sent = live.producer(spark, log_csv, topic_folder=f"{base}/topic", limit=None)
    assert sent == shop_events(spark, sf0001).count()
    records = spark.read.parquet(f"{base}/topic")
    live.producer(spark, log_csv, topic_folder=f"{base}/twice", limit=20)
    live.producer(spark, log_csv, topic_folder=f"{base}/twice", limit=20)
    again = spark.read.parquet(f"{base}/twice")
    assert again.select("partition", "offset").distinct().count() == again.count() == 40
    assert records.groupBy("partition", "offset").count().where("count > 1").count() == 0

    live.scorer(spark, f"{base}/exports", f"{base}/ck", topic_folder=f"{base}/topic", available_now=True).awaitTermination()
    exported = jobs.read_csv_output(spark, f"{base}/exports", SCORED)

    # The stream over the published log gives the batch scoring of the log for every window
    # that the final watermark (latest event time minus 10 minutes) has closed.
    batch = score_event_log(spark, sf0001)
    latest = log_events(shop_events(spark, sf0001)).agg(F.max("event_ts")).collect()[0][0]
    closed = batch.where(F.col("window_start") + F.expr("INTERVAL 5 MINUTES") <= F.lit(latest - dt.timedelta(minutes=10)))
    keys = ["window_start", "user_id", "user_session", "cart_count", "view_count", "total_cart_value", "propensity_score"]
    got = sorted(map(tuple, exported.select(*keys).collect()), key=repr)
    want = sorted(map(tuple, closed.select(*keys).collect()), key=repr)
    assert got and got == want

    tables = live.dashboard(spark, f"{base}/exports", now=dt.datetime(2024, 4, 1, tzinfo=dt.timezone.utc))
    headline = tables["headline"].collect()[0]
    files = [f for f in os.listdir(f"{base}/exports") if f.endswith(".csv")]
    assert headline.file_count == len(files)
    assert len(files) <= 100
    assert headline.abandonment_count == exported.count()
    assert tables["segment_counts"].count() == 3
    assert tables["rank_whales"].where(F.col("total_cart_value") < 500).count() == 0


def test_command_line_parses_each_program():
    from cartlens.__main__ import parse_args

    assert parse_args(["producer", "--log", "x.csv", "--topic-folder", "t"]).limit == 1_000_000
    assert parse_args(["scorer", "--output", "o", "--checkpoint", "c", "--servers", "h:9092"]).servers == "h:9092"
    assert parse_args(["dashboard", "--exports", "e"]).program == "dashboard"
    backfill = parse_args(["detector", "--output", "o", "--checkpoint", "c", "--topic-folder", "t", "--available-now"])
    limited = ["scorer", "--output", "o", "--checkpoint", "c", "--servers", "h:9092", "--batch-limit", "50000"]
    assert parse_args(limited).batch_limit == 50_000
    assert backfill.available_now and backfill.topic_folder == "t"
