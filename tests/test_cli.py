"""The command line lists every job."""

from __future__ import annotations

from dailypanel import __main__ as cli


def test_list_names_every_job(capsys):
    cli.main(["--list"])
    listed = {line.split()[0] for line in capsys.readouterr().out.splitlines() if line.strip()}
    assert {"stage_cases", "daily_trends", "top_ten_countries", "build_all_datasets"} <= listed
    assert listed == set(cli.available_jobs())
