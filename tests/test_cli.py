"""The command-line runner runs a job and prints its rows."""

import os
import subprocess
import sys


def test_cli_runs_a_job(sf0001, tmp_path):
    env = dict(os.environ)
    env["PYTHONPATH"] = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    out = subprocess.run(
        [sys.executable, "-m", "marketlens", "sellable_skus", sf0001, "--master", "local[2]", "--show", "3"],
        capture_output=True,
        text=True,
        env=env,
        cwd=tmp_path,
        timeout=600,
    )
    assert out.returncode == 0, out.stderr[-2000:]
    assert "|sku" in out.stdout and "only showing top 3 rows" in out.stdout
