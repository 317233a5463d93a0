"""Each query that has reference SQL must return the same rows as DuckDB over
the same tables, at sf0.01 and on the copy with odd rows (nulls, repeats)."""

from __future__ import annotations

import os

import pytest

from mailsift.plans import queries as q
from mailsift.plans.sql import reference_sql
from tests.compare import canon, duck_rows, spark_rows

CASES = sorted(name for name in reference_sql() if hasattr(q, name))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", CASES)
def test_matches_reference_sql(spark, data_root, folder, name):
    base = os.path.join(data_root, folder)
    cols_s, rows_s = spark_rows(getattr(q, name)(spark, base))
    cols_d, rows_d = duck_rows(base, reference_sql()[name])
    assert cols_s == cols_d
    a, b = canon(rows_s), canon(rows_d)
    assert len(a) == len(b)
    diff = [(x, y) for x, y in zip(a, b) if x != y]
    assert not diff, diff[:3]
