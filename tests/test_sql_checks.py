"""Every job that has independent SQL returns the same rows as DuckDB."""

import pytest

from footfall import jobs, sql
from tests.compare import assert_same, duck, duck_rows, spark_rows
from tests.conftest import data_dir


def job_for(name):
    return getattr(jobs, f"{name}_job", None) or getattr(jobs, name)


def folders():
    base = data_dir()
    out = [base / "sf0.01"]
    if (base / "odd").exists():
        out.append(base / "odd")
    return out


@pytest.mark.parametrize("folder", folders(), ids=lambda p: p.name)
@pytest.mark.parametrize("name", sql.names())
def test_job_matches_its_sql(spark, name, folder):
    actual = spark_rows(job_for(name)(spark, str(folder)))
    expected = duck_rows(duck(folder), sql.load(name))
    assert_same(actual, expected, f"{name} on {folder.name}")
