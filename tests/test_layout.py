"""The library and its tests stand alone: they import nothing from the check folder or the entry module."""

from __future__ import annotations

import pathlib
import re

ROOT = pathlib.Path(__file__).resolve().parents[1]
FORBIDDEN = re.compile(r"^\s*(from|import)\s+(_checks|__spark_entry__)\b", re.MULTILINE)


def test_no_imports_of_checks_or_entry():
    for folder in ("churnlift", "tests"):
        for path in (ROOT / folder).rglob("*.py"):
            assert not FORBIDDEN.search(path.read_text()), path
