"""The command-line runner lists every job and writes a job's result."""

from __future__ import annotations

import os
import subprocess
import sys


def test_submitted_master_is_kept():
    code = "from searchlens.session import build_session; print('MASTER', build_session().sparkContext.master)"
    env = os.environ | {"PYSPARK_SUBMIT_ARGS": "--master local[2] pyspark-shell"}
    done = subprocess.run([sys.executable, "-c", code], env=env, capture_output=True, text=True, timeout=120)
    assert "MASTER local[2]" in done.stdout
