"""The command line runs the refresh and reports against a tables folder."""

import os
import tempfile

from postmart.__main__ import main
from postmart.sinks import tables as sink


def test_refresh_and_report_from_the_command_line(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    out = tempfile.mkdtemp(prefix="cli-")
    assert main(["refresh", tables, f"{out}/warehouse", "--as-of", "2026-07-01T00:00:00"]) == 0
    dims = sink.read_published(spark, f"{out}/warehouse", "dim_channels")
    assert dims.count() > 0
    assert main(["report", "vision_summary", tables, f"{out}/vision"]) == 0
    assert spark.read.parquet(f"{out}/vision").count() > 0
    assert main(["report", "channel_daily_metrics", tables, f"{out}/daily", "--channel", "no such channel"]) == 0
    assert spark.read.parquet(f"{out}/daily").count() == 0
