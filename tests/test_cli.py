"""Tests for the command-line interface."""

import shlex
from datetime import date

import pytest

from metricmill import Period, commands
from metricmill.catalog import get_builtin_queries
from metricmill.cli import build_parser, main
from metricmill.sources.schemas import EXPERIMENTS, FEED, MESSAGES
from tests.compare import read_stored_rows
from tests.tables import make_event, make_experiment, make_message, write_part


@pytest.fixture
def run(spark, tmp_path, monkeypatch):
    """Provide a function that runs a command on two days of synthetic logs and returns its saved rows."""
    monkeypatch.setattr("metricmill.cli.build_session", lambda: spark)
    feed_rows = [
        make_event(user_id, f"2023-03-0{day} 09:00", action, exp_group=user_id % 2)
        for day in (1, 2)
        for user_id in range(12)
        for action in ["view"] * 3 + ["like"] * (user_id % 3)
    ]
    write_part(tmp_path, FEED, feed_rows)
    write_part(tmp_path, MESSAGES, [make_message(1, 1, "2023-03-02 09:00")])
    write_part(
        tmp_path, EXPERIMENTS, [make_experiment(1, "2023-03-02", "2023-03-02", 0, 1)]
    )

    def run_command(line):
        argv = shlex.split(line.replace("OUT", str(tmp_path / "out")))
        main([*argv, "--data-dir", str(tmp_path), "--save", str(tmp_path / "result")])
        return read_stored_rows(tmp_path, "result")

    return run_command


@pytest.mark.parametrize(
    ("line", "rows"),
    [
        ("load-logs --store OUT --period 2023-03-02..2023-03-02", 2),
        ("daily-mart --mart OUT --run-date 2023-03-03 --register-as nightly_mart", 3),
        ("backfill-mart --mart OUT --period 2023-03-02..2023-03-09", 3),
        ("correct-mart --mart OUT", 0),
        ("feed-report --output OUT --run-date 2023-03-03", 16),
        ("app-report --output OUT --run-date 2023-03-02 --estimate-users", 5),
        ("digest-archive --output OUT", 18),
        ("check-alerts --output OUT --now 2023-03-01T09:15 --rule 3,8", 4),
        (
            "aa-test --output OUT --period 2023-03-01..2023-03-02 --pair 0,1 --replicates 9",
            1,
        ),
        ("ab-test --output OUT --period 2023-03-01..2023-03-02 --pair 0,1 --seed 4", 6),
        (
            "linearized-test --output OUT --period 2023-03-01..2023-03-02 --pairs 0,1 1,0",
            2,
        ),
        (
            "power-analysis --output OUT --period 2023-03-01..2023-03-02 --pair 0,1 --losses 0 9",
            8,
        ),
        ("rollout-review --output OUT --run-date 2023-03-03", 1),
        ("early-review --output OUT --run-date 2023-03-03", 1),
        ("survival-review --output OUT --cutoff 2023-03-01", 0),
        (
            "publish-logs --feed-table by_reader --message-table by_sender --location OUT",
            13,
        ),
        ("stream replies --output OUT --backtest", 0),
        ("stream user-lifespan --output OUT", 12),
        (
            "sql 'FROM {db}.feed_actions SELECT * WHERE user_id = :id' --parameters id=0",
            6,
        ),
        ("query feed_daily_kpis", 2),
        ("query smoothed_user_ctr --period 2023-03-01..2023-03-01 --pair 0,7", 6),
    ],
    ids=lambda value: str(value).split()[0],
)
def test_every_command_runs_end_to_end(run, line, rows):
    assert len(run(line)) == rows


def test_parses_options_into_typed_arguments():
    line = "aa-test --data-dir d --output o --period 2023-02-23..2023-03-01 --pair 2,3 --seed 7"
    assert vars(build_parser().parse_args(line.split())) == {
        "command": commands.aa_test,
        "data_dir": "d",
        "output": "o",
        "period": Period(date(2023, 2, 23), date(2023, 3, 1)),
        "pair": (2, 3),
        "seed": 7,
        "save": None,
    }


def test_rejects_period_with_end_before_start(capsys):
    with pytest.raises(SystemExit):
        main(
            "backfill-mart --data-dir d --mart m --period 2023-03-02..2023-03-01".split()
        )
    assert "invalid period" in capsys.readouterr().err


def test_help_lists_all_builtin_queries(capsys):
    with pytest.raises(SystemExit):
        main(["query", "--help"])
    assert set(get_builtin_queries()) <= set(capsys.readouterr().out.split())
