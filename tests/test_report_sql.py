"""Each study table computed by Spark equals its plain-SQL statement run by DuckDB."""

import pytest

from cohortlab import jobs
from cohortlab.plans.report_sql import ORACLE_SQL
from compare import diff, duck_rows


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_matches_report_sql(spark, data_dir, scale, name):
    import os

    source = os.path.join(data_dir, scale)
    cols, expected = duck_rows(source, ORACLE_SQL[name])
    df = getattr(jobs, name)(spark, source)
    assert df.columns == cols
    problems = diff([tuple(r) for r in df.collect()], expected)
    assert not problems, problems
