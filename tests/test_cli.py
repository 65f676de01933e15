"""The command line lists every job and runs one without collecting rows."""

from __future__ import annotations

import inspect
import os
import tempfile

import pytest

from regimekit import __main__ as cli
from regimekit import jobs


def test_every_job_is_offered():
    offered = set(cli.job_names())
    public = {
        name for name, fn in vars(jobs).items()
        if inspect.isfunction(fn) and not name.startswith("_") and fn.__module__ == jobs.__name__
        and name != "store_for"
    }
    assert offered == public


def test_unknown_job_is_rejected():
    with pytest.raises(SystemExit):
        cli.main(["no_such_job", "--root", "/nowhere"])


def test_runs_a_job(spark, capsys):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    warehouse = tempfile.mkdtemp(prefix="cli-")
    assert cli.main(["regime_decisions", "--root", root, "--as-of", "2026-12-15",
                     "--run-ts", "2026-12-15T06:00:00Z", "--warehouse", warehouse]) == 0
    assert "regime_decisions:" in capsys.readouterr().out
    assert os.path.isdir(warehouse)
