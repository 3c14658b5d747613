"""Plan shapes: no Python evaluation, pruned scans, a broadcast lookup."""

from __future__ import annotations

import pytest

from clientpulse.jobs import analysis, archive
from tests.conftest import data_dir


def plan_text(df, capsys) -> str:
    df.explain(mode="formatted")
    return capsys.readouterr().out


def test_trailing_scan_reads_few_columns_and_pushes_day_filter(spark, capsys):
    text = plan_text(analysis.device_totals(spark, data_dir("sf0.01")), capsys)
    assert "PushedFilters: [IsNotNull(day), GreaterThanOrEqual(day," in text
    assert "ReadSchema: struct<key:string,value:string,calculate_time:string,day:string,hour:string>" in text


def test_language_names_are_broadcast(spark, capsys):
    text = plan_text(analysis.leaderboard_with_language_names(spark, data_dir("sf0.01")), capsys)
    assert "BroadcastHashJoin" in text
