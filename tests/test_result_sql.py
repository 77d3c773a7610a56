"""Every query with result SQL must return the same rows as that SQL run in DuckDB."""

import pytest

from frames import PLANS_DIR, diff, duckdb_rows, result_sql
from ratewise import jobs

NAMES = sorted(p.stem for p in PLANS_DIR.glob("*.sql"))


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_matches_result_sql(spark, data_root, name, scale):
    data_dir = f"{data_root}/{scale}"
    df = getattr(jobs, name)(spark, data_dir)
    cols, expected = duckdb_rows(data_dir, result_sql(name))
    assert df.columns == cols
    assert diff(df.collect(), expected) == []
