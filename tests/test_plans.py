"""Physical plans: filters reach the scan, only needed columns are read,
aggregates combine before the shuffle, top-k stays bounded, no Python UDFs."""

from __future__ import annotations

import pytest

from crease.plans import batch
from tests.oracle import data_dir


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def folder():
    return data_dir("sf0.001")


def test_topic_filter_and_columns_reach_the_scan(spark, folder):
    text = plan(batch.batting_windows(spark, folder))
    assert "PushedFilters: [IsNotNull(topic), EqualTo(topic,batting-balls)]" in text
    assert "ReadSchema: struct<topic:string,value:string>" in text


def test_window_aggregate_is_partial_before_the_shuffle(spark, folder):
    text = plan(batch.batting_windows_validated(spark, folder))
    assert text.count("HashAggregate") >= 2 and "Exchange" in text
    assert "partial_sum" in text


def test_top_k_is_take_ordered(spark, folder):
    text = plan(batch.top_batters(spark, folder))
    assert "TakeOrderedAndProject" in text


@pytest.mark.parametrize("job", [batch.batting_windows, batch.top_run_scorers, batch.career_batting,
                                 batch.player_match_trend, batch.stream_window_updates,
                                 batch.running_strike_rate, batch.numbered_catalogue,
                                 batch.select_players, batch.decode_match_summaries_job])
def test_no_python_udf_in_plan(spark, folder, job):
    text = plan(job(spark, folder))
    for node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas"):
        assert node not in text


def test_card_careers_read_only_needed_columns(spark, folder):
    text = plan(batch.career_batting_from_cards(spark, folder))
    assert "ReadSchema: struct<name:string,runs:int,ballsFaced:int>" in text


def test_small_scan_is_spread_after_the_topic_filter(spark, folder):
    text = batch.batting_windows(spark, folder)._jdf.queryExecution().optimizedPlan().toString()
    spread = text.index("Repartition")
    topic_filter = text.index("(topic#")
    assert spread < topic_filter  # the filter sits below the shuffle in the printed tree
    assert "Generate inline(" in text and text.count("from_json") == 1
