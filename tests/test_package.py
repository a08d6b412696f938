"""The package imports on its own, module by module."""

from __future__ import annotations

import os
import subprocess
import sys

CHECK = """
import importlib, pkgutil, sys
import circstat
names = [m.name for m in pkgutil.walk_packages(circstat.__path__, "circstat.")]
assert len(names) >= 25, names
for name in names:
    importlib.import_module(name)
assert "__spark_entry__" not in sys.modules
assert not any(m == "_checks" or m.startswith("_checks.") for m in sys.modules)
"""


def test_every_module_imports_without_the_entry_points():
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    done = subprocess.run([sys.executable, "-c", CHECK], cwd=root, capture_output=True, text=True, timeout=300)
    assert done.returncode == 0, done.stderr
