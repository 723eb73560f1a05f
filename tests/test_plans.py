"""Physical plans: filters and columns reach the scan, rankings limit before the
shuffle, and no Python runs on executors outside the detector."""

import os

from postmart.plans import posts, reports
from postmart.plans.marts import Warehouse


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_reads_only_needed_columns(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    plan = _plan(posts.run_channel_activity_gaps(spark, tables))
    assert "IsNotNull(channel_name)" in plan and "IsNotNull(message_date)" in plan
    assert "message_text" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_top_k_limits_before_shuffle(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    plan = _plan(posts.run_top_words_per_channel(spark, tables))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_reports_stay_in_the_jvm(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    w = Warehouse(spark, tables)
    for df in [reports.channel_summary(w.fct_messages, w.dim_channels), posts.run_script_mix_per_channel(spark, tables)]:
        plan = _plan(df)
        assert "Python" not in plan and "ArrowEval" not in plan
