"""Every query that has reference SQL returns the same rows as DuckDB.

The SQL files live beside the operators; each is named after the job in
``tiffin.plans.jobs`` that it checks. Both the regular tables and the copy
with nulls, repeats and repeated keys are used.
"""

import pathlib

import pytest

from tiffin.plans import jobs
from tests.oracle import assert_same, duck

SQL_DIRS = sorted(pathlib.Path(__file__).resolve().parents[1].glob("tiffin/**/sql"))
CASES = sorted((p.stem, p) for d in SQL_DIRS for p in d.glob("*.sql"))
# Jobs whose result another query's SQL already states.
ALIASES = {"star_etl": "build_fact_orders"}
CASES += sorted((job, next(p for n, p in CASES if n == sql)) for job, sql in ALIASES.items())


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,path", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, name, path, folder_name):
    import os
    from tests.conftest import data_root
    folder = os.path.join(data_root(), folder_name)
    df = getattr(jobs, name)(spark, folder)
    assert_same(df, duck(folder), path.read_text())
