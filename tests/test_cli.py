"""The command line lists and runs jobs."""

from __future__ import annotations

from tripzones import __main__ as cli


def test_lists_every_job_taking_a_root():
    names = cli.job_names()
    assert "heat_map_daily" in names and "zone_popularity" in names
    assert "_data" not in names and "write_heat_map" not in names


def test_runs_a_job(spark, sf0001, capsys):
    assert cli.main(["run", "monthly_trip_volume", sf0001]) == 0
    assert "pickup_month" in capsys.readouterr().out


def test_unknown_job_is_refused(spark, sf0001):
    assert cli.main(["run", "no_such_job", sf0001]) == 2
