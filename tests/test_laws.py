"""Relations that must hold between the reports, checked on whole tables."""

import datetime as dt
import decimal
import json
import os

import pytest
from pyspark.sql import functions as F

from postmart.plans import detections, reports
from postmart.plans.marts import Warehouse


@pytest.fixture(scope="module")
def w(spark, data_root):
    return Warehouse(spark, os.path.join(data_root, "sf0.01"))


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_summary_is_engagement_without_null_channel(w):
    summary = reports.channel_summary(w.fct_messages, w.dim_channels)
    engagement = w.fct_channel_engagement.where(F.col("channel_name").isNotNull()).select(
        "channel_name", "total_messages", "total_views", "total_forwards"
    )
    assert _rows(summary) == _rows(engagement)


def test_daily_totals_add_up_to_summary_minus_undated(w):
    channel = "tenaplus_pharma"
    daily = reports.channel_daily_metrics(w.fct_messages, w.dim_channels, w.dim_dates, channel)
    day_total = daily.agg(F.sum("total_messages")).first()[0]
    summary = reports.channel_summary(w.fct_messages, w.dim_channels).where(F.col("channel_name") == channel).first()
    undated = w.fact_posts.where(
        (F.col("channel_name") == channel) & F.col("message_date").isNull() & F.col("message_id").isNotNull()
    ).count()
    assert day_total == summary.total_messages - undated
    dates = [r.full_date for r in daily.collect()]
    assert dates == sorted(dates, reverse=True)


def test_all_timelines_agree_with_one_channel_report(w):
    channel = "tenaplus_pharma"
    all_days = reports.all_channel_timelines(w.fct_messages, w.dim_channels, w.dim_dates)
    one = reports.channel_daily_metrics(w.fct_messages, w.dim_channels, w.dim_dates, channel)
    assert _rows(all_days.where(F.col("channel_name") == channel).drop("channel_name")) == _rows(one)


def test_vision_and_classification_are_the_same_rows_in_count_order(w):
    vision = reports.vision_summary(w.image_enrichment_weighted).collect()
    classes = reports.classification_distribution(w.image_enrichment_weighted).collect()
    assert [tuple(r) for r in vision] == [tuple(r) for r in classes]
    counts = [r.total_detected for r in vision]
    assert counts == sorted(counts, reverse=True)
    weighted = reports.vision_summary(w.image_enrichment_weighted)
    expanded = reports.vision_summary(w.fct_image_enrichment)
    assert _rows(weighted) == _rows(expanded)


def test_exact_links_are_substring_links(w):
    exact = detections.exact_image_enrichment(w.detected_objects, w.fact_posts).select("detection_id", "message_key")
    loose = w.fct_image_enrichment.select("detection_id", "message_key")
    assert exact.exceptAll(loose).count() == 0


def test_reports_from_posts_equal_reports_over_marts(w):
    assert _rows(reports.channel_summary_from_posts(w.fact_posts)) == _rows(
        reports.channel_summary(w.fct_messages, w.dim_channels))
    assert _rows(reports.all_channel_timelines_from_posts(w.fact_posts)) == _rows(
        reports.all_channel_timelines(w.fct_messages, w.dim_channels, w.dim_dates))
    for channel in ["tenaplus_pharma", "DawaLink", "no such channel"]:
        from_posts = reports.channel_daily_metrics_from_posts(w.fact_posts, channel).collect()
        over_marts = reports.channel_daily_metrics(w.fct_messages, w.dim_channels, w.dim_dates, channel).collect()
        assert [tuple(r) for r in from_posts] == [tuple(r) for r in over_marts]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_report_documents_hold_every_field_of_the_reports(spark, data_root, folder):
    tables = os.path.join(data_root, folder)

    def rows(df):
        plain = {dt.date: str, decimal.Decimal: float}  # as JSON has them
        return [{k: plain.get(type(v), lambda x: x)(v) for k, v in r.asDict().items()} for r in df.collect()]

    documents = {(r.report, r.channel_name): json.loads(r.document) for r in reports.run_export_report_json(spark, tables).collect()}
    summary = rows(reports.run_channel_summary(spark, tables))
    assert sorted(documents["summary", None]["data"], key=str) == sorted(summary, key=str)
    for name, key, report in (("vision", "vision_insights", reports.run_vision_summary),
                              ("classification", "classification_matrix", reports.run_classification_distribution)):
        assert sorted(documents[name, None][key], key=str) == sorted(rows(report(spark, tables)), key=str)
    days = rows(reports.run_all_channel_timelines(spark, tables))
    assert {name for report, name in documents if report == "daily"} == {r["channel_name"] for r in summary}
    for (report, name), document in documents.items():
        if report == "daily":
            own = [{k: v for k, v in r.items() if k != "channel_name"} for r in days if r["channel_name"] == name]
            assert document == {"channel": name, "timeline": sorted(own, key=lambda r: r["full_date"], reverse=True)}
