"""Every query with DuckDB SQL beside its plan matches that SQL on the sample and odd tables."""

from pathlib import Path

import pytest

from compare import diff
from reelhouse import jobs

SQL_DIR = Path(__file__).resolve().parent.parent / "reelhouse" / "plans" / "sql"
NAMES = sorted(p.stem for p in SQL_DIR.glob("*.sql"))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_query_matches_duckdb_sql(spark, data_root, name, folder):
    path = f"{data_root}/{folder}"
    sql = (SQL_DIR / f"{name}.sql").read_text()
    assert diff(getattr(jobs, name)(spark, path), path, sql) == ""
