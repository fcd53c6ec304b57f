"""Check that every plan with a reference SQL query returns the same rows as that query."""

import pytest

from ontoprobe.plans import history, lineage, quality, stages, statements, traffic
from tests.support.compare import assert_matches_sql

PLAN_SQL_CASES = [
    pytest.param(
        getattr(module, name.removesuffix("_SQL").lower()),
        sql,
        id=name.removesuffix("_SQL").lower(),
    )
    for module in (history, lineage, quality, stages, statements, traffic)
    for name, sql in vars(module).items()
    if name.endswith("_SQL")
]


@pytest.mark.parametrize("data", ["awkward_dir", "sample_dir", "empty_dir"])
@pytest.mark.parametrize("plan, sql", PLAN_SQL_CASES)
def test_plan_matches_sql(spark, request, plan, sql, data):
    data_dir = request.getfixturevalue(data)
    assert_matches_sql(plan(spark, data_dir), data_dir, sql)
