"""Compare job results with their SQL specifications."""

from pathlib import Path

import pytest

from axlework import jobs
from axlework.specifications import load_specifications
from tests.support import assert_matches_specification

JOBS_WITH_SQL = sorted(set(load_specifications()) & set(jobs.__all__))


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_job_matches_sql_specification(spark, data_root, side_by_side, tables, name):
    def compare(tables, name):
        tables_dir = f"{data_root}/{tables}"
        if tables == "odd" and not Path(tables_dir).exists():
            pytest.skip("the tables with extra nulls and repeats are not installed")
        assert_matches_specification(
            getattr(jobs, name)(spark, tables_dir), tables_dir, name
        )

    side_by_side(compare)
