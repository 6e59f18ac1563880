"""The command line runs analyses and jobs."""

from __future__ import annotations

import os
import subprocess
import sys

from canvass.__main__ import ANALYSES, main


def test_list_and_analysis(spark, small, capsys):
    assert main(["list"]) == 0
    assert "senate_rankings" in capsys.readouterr().out
    assert main(["analysis", "seat_summary", "--data", small]) == 0
    assert "seats_total" in capsys.readouterr().out


def test_clean_long_reports_counts(spark, small, scratch, capsys):
    assert main(["clean-long", "--data", small, "--output", os.path.join(scratch, "out")]) == 0
    assert "rows before" in capsys.readouterr().out


def test_every_analysis_is_callable():
    assert all(callable(fn) for fn in ANALYSES.values())


def _run(*args: str) -> str:
    """Run the command in a process of its own, which knows no table yet."""
    done = subprocess.run(
        [sys.executable, "-m", "canvass", *args], capture_output=True, text=True, timeout=600
    )
    assert done.returncode == 0, done.stderr[-2000:]
    return done.stdout
