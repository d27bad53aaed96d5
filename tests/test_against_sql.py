"""Every job that has a DuckDB statement returns the same rows as it."""

import pytest

from mercato import jobs
from mercato.sql import available, statement
from tests.compare import diff, duck, rows_of_duck, rows_of_spark

# Columns stamped with the run's clock or chosen freely by the job.
OPEN_COLUMNS = {"created_at", "ingestion_timestamp", "id"}


@pytest.mark.parametrize("folder_name", ["odd", "sf0.001"])
@pytest.mark.parametrize("name", available())
def test_job_matches_sql(spark, data_root, folder_name, name):
    folder = f"{data_root}/{folder_name}"
    df = getattr(jobs, name)(spark, folder)
    sql = statement(name)
    con = duck(folder)
    cols = [c for c in df.columns if c not in OPEN_COLUMNS and c in con.sql(sql).columns]
    problems = diff(rows_of_spark(df, cols), rows_of_duck(con, sql, cols))
    assert not problems, "\n".join(problems)
