"""The library stands alone, every job says what it does, and amount text in
all its written forms reads as the exact decimal."""

from __future__ import annotations

import ast
import inspect
from decimal import Decimal
from pathlib import Path

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

import tallyline
from tallyline import cli
from tallyline.functions import columns as C
from tallyline.plans import jobs
from tallyline.streaming import jobs as streams

ROOT = Path(tallyline.__file__).parent


def _imported(path: Path) -> set[str]:
    names = set()
    for node in ast.walk(ast.parse(path.read_text())):
        if isinstance(node, ast.Import):
            names |= {a.name.split(".")[0] for a in node.names}
        elif isinstance(node, ast.ImportFrom) and node.module:
            names.add(node.module.split(".")[0])
    return names


def test_library_and_tests_import_nothing_outside():
    """The package and its tests run without the repository's check folder."""
    for folder in (ROOT, ROOT.parent / "tests"):
        for path in folder.rglob("*.py"):
            assert not any(n.startswith("_") for n in _imported(path) - {"__future__"}), path


def test_every_job_is_described():
    for name in cli.job_names():
        fn = getattr(jobs, name, None) or getattr(streams, name)
        assert inspect.getdoc(fn), name


def _written(amount: Decimal, commas: bool, decimals: bool) -> str:
    whole, frac = f"{amount:.2f}".split(".")
    if commas:
        whole = f"{int(whole):,}"
    return f"{whole}.{frac}" if decimals or frac != "00" else whole


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.decimals(min_value=0, max_value=10**12, places=2,
                                      allow_nan=False, allow_infinity=False),
                          st.booleans(), st.booleans()), min_size=1, max_size=20))
def test_amount_text_reads_exactly(spark, cases):
    rows = [(_written(a, c, d),) for a, c, d in cases]
    got = [r[0] for r in spark.createDataFrame(rows, "t string")
           .select(C.parse_amount("t")).collect()]
    assert got == [a for a, _, _ in cases]
