"""The command line lists and runs jobs."""

from __future__ import annotations

from crease.__main__ import jobs, main
from tests.oracle import data_dir


def test_list_names_every_job(capsys):
    assert main(["list"]) == 0
    listed = [line.split()[0] for line in capsys.readouterr().out.splitlines()]
    assert listed == sorted(jobs())
    assert {"top_run_scorers", "feed_to_careers", "live_batting_stats_validated"} <= set(listed)


def test_run_shows_a_result(spark, capsys):
    assert main(["run", "top_batters", data_dir("sf0.001"), "--show", "3"]) == 0
    assert "player" in capsys.readouterr().out
