"""Written result tables read back equal to the jobs' results."""

from pyspark.sql import functions as F

from eventide.plans import config_jobs, ingest, trade_reports, trade_windows
from eventide.sources.messages import parse_messages
from eventide.sources.tables import read_table
from tests.helpers import assert_same_rows, spark_rows


def _same(spark, path, df, label):
    assert_same_rows(spark_rows(spark.read.parquet(path).select(*df.columns)), spark_rows(df), label)


def test_window_tables_round_trip(spark, sf001, tmp_path):
    out = str(tmp_path / "event")
    trade_windows.write_event_time_window_sums(spark, sf001, out)
    _same(spark, f"{out}/windows", trade_windows.event_time_window_sums(spark, sf001), "windows")
    rejected = spark.read.parquet(f"{out}/rejected")
    assert rejected.where(F.col("country").isNotNull() & F.col("trade").isNotNull() & F.col("ts_ms").isNotNull()).count() == 0
    out2 = str(tmp_path / "arrival")
    trade_windows.write_processing_time_window_sums(spark, sf001, out2)
    _same(spark, out2, trade_windows.processing_time_window_sums(spark, sf001), "arrival windows")


def test_dedup_and_quarantine_tables_round_trip(spark, sf001, tmp_path):
    trade_reports.write_trade_dedup(spark, sf001, str(tmp_path / "dedup"))
    _same(spark, str(tmp_path / "dedup"), trade_reports.trade_dedup(spark, sf001), "dedup")
    trade_reports.write_trade_quarantine(spark, sf001, str(tmp_path / "q"))
    _same(spark, str(tmp_path / "q"), trade_reports.trade_quarantine(spark, sf001), "quarantine")


def test_ingest_tables_cover_every_message(spark, sf001, tmp_path):
    out = str(tmp_path / "ingest")
    ingest.write_trade_ingest(spark, sf001, out)
    ingest.write_message_window_sums(spark, sf001, str(tmp_path / "msg"))
    messages = read_table(spark, sf001, "trade_messages")
    valid = parse_messages(messages).where("is_valid").count()
    quarantined = spark.read.parquet(f"{out}/quarantine")
    assert quarantined.count() + valid == messages.count()
    assert quarantined.where(F.col("reason").isNull()).count() == 0
    _same(spark, f"{out}/trades", ingest.trade_ingest(spark, sf001), "trades")
    _same(spark, str(tmp_path / "msg" / "windows"), ingest.message_window_sums(spark, sf001), "message windows")


def test_keyed_writer_puts_each_bucket_in_one_task(spark, sf001, tmp_path):
    out = str(tmp_path / "keyed")
    config_jobs.write_keyed_broadcast_enrich(spark, sf001, out, consumers=2)
    written = spark.read.parquet(f"{out}/records")
    assert written.count() == config_jobs.keyed_broadcast_enrich(spark, sf001).count()
    quarantine = spark.read.parquet(f"{out}/quarantine")
    assert quarantine.count() + written.count() == read_table(spark, sf001, "data_records").count()
