"""Every table that has a DuckDB statement of its expected result matches it on the sample folders."""

from __future__ import annotations

import os

import pytest

from caseloom import jobs
from caseloom.plans import expected_results_sql

from caseloom_helpers import assert_same, data_root, duck_for

FOLDERS = ("sf0.01", "odd")
CASES = [(name, folder) for name in expected_results_sql() for folder in FOLDERS]


@pytest.mark.parametrize("name,folder", CASES)
def test_matches_expected_result_statement(spark, name, folder):
    root = os.path.join(data_root(), folder)
    if not os.path.isdir(root):
        pytest.skip(f"no folder {folder}")
    df = getattr(jobs, name)(spark, root)
    assert_same(df, duck_for(root), expected_results_sql()[name])
