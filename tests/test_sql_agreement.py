"""Every query that has a SQL statement of its result agrees with DuckDB running it."""

from __future__ import annotations

import pytest

from tallygate.plans import tables
from tallygate.plans.oracle import ORACLE_SQL

from compare import assert_same, duck

NAMES = sorted(ORACLE_SQL)


@pytest.mark.parametrize("name", NAMES)
def test_small_tables(spark, small_dir, name):
    assert_same(getattr(tables, name)(spark, small_dir), duck(small_dir), ORACLE_SQL[name])


@pytest.mark.parametrize("name", NAMES)
def test_odd_tables(spark, odd_dir, name):
    assert_same(getattr(tables, name)(spark, odd_dir), duck(odd_dir), ORACLE_SQL[name])
