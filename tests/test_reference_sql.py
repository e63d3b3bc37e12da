"""Every job with reference SQL gives the same rows as DuckDB, on regular and odd tables."""

import pytest

from barlake import jobs
from barlake.reference_sql import REFERENCE_SQL
from tests.compare import assert_same, duck


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_reference_sql(spark, name, which, request):
    tables_dir = request.getfixturevalue(which)
    df = getattr(jobs, name)(spark, tables_dir)
    assert_same(df, duck(tables_dir), REFERENCE_SQL[name])
