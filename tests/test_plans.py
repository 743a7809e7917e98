"""Physical plans keep the properties the jobs rely on at scale."""

from __future__ import annotations

import contextlib
import io
import re

from cartlens.plans import exports, topic


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def test_listing_never_reads_file_bodies(spark, sf001):
    text = plan_text(exports.list_exports(spark, sf001))
    schemas = re.findall(r"ReadSchema: (struct<[^\n]*>)", text)
    assert schemas and all("content" not in s for s in schemas)


def test_newest_files_are_chosen_before_bodies_are_read(spark, sf001):
    text = plan_text(exports.scan_latest_exports(spark, sf001))
    assert "In(path" in text


def test_window_features_shuffle_once_after_a_partial_aggregate(spark, sf001):
    text = plan_text(topic.window_features(spark, sf001))
    assert len(re.findall(r"Arguments: hashpartitioning", text)) == 1
    assert "partial_count" in text
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_report_figures_are_one_global_aggregate(spark, sf001):
    text = plan_text(exports.abandonment_report(spark, sf001))
    assert "partial_sum" in text
    assert "Arguments: hashpartitioning" not in text
    assert "Arguments: SinglePartition" in text
