"""Reports against their reference SQL run in DuckDB over the same tables."""

import duckdb
import pytest

from stockflow import jobs
from stockflow.plans import sql
from stockflow.schema import ALL_TABLES
from tests.conftest import assert_rows_equal, data_dir

SCALES = ["sf0.01", "odd"]


def duck(scale):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in ALL_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir(scale)}/{t}.parquet')")
    return con


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", sql.available())
def test_matches_reference_sql(spark, name, scale):
    got = getattr(jobs, name)(spark, data_dir(scale)).collect()
    want = duck(scale).execute(sql.load(name)).fetchall()
    assert_rows_equal(got, want)
