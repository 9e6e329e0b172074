"""Every module imports without a running Spark session, so tools can load the
library (and list its jobs) before any session exists."""

from __future__ import annotations

import pkgutil
import subprocess
import sys
from pathlib import Path

import jobsync

ROOT = Path(jobsync.__file__).resolve().parent.parent


def test_modules_import_without_a_session():
    names = [m.name for m in pkgutil.walk_packages(jobsync.__path__, "jobsync.")]
    code = "import importlib\nfor n in %r:\n    importlib.import_module(n)\n" % names
    done = subprocess.run([sys.executable, "-c", code], cwd=ROOT, capture_output=True, text=True, timeout=120)
    assert done.returncode == 0, done.stderr[-2000:]
