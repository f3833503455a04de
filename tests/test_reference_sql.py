"""Each query equals its DuckDB reference SQL, row for row, on the sf0.01 tables and the odd tables."""

from __future__ import annotations

import pytest

from tests.compare import diff
from tests.reference_pairs import PAIRS


@pytest.mark.parametrize("name", sorted(PAIRS))
@pytest.mark.parametrize("folder_fixture", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, name, folder_fixture):
    folder = request.getfixturevalue(folder_fixture)
    job, sql = PAIRS[name]
    assert diff(job(spark, folder), folder, sql) == ""
