"""Every job that has reference SQL returns exactly the rows of that SQL (as a multiset)."""

import pytest

from helpers import chat_tables, differing_rows_via_parquet, duck_rows, same_multiset, spark_rows
from parley.plans import analytics, conversation, steps, storage, summary
from parley.plans.sql import available, reference_sql

MODULES = [summary, conversation, analytics, storage, steps]

# Exact results with millions of rows: compared inside DuckDB instead of in Python.
LARGE = {"active_conversations_per_minute"}


def job(name):
    for m in MODULES:
        fn = getattr(m, name, None)
        if fn is not None:
            return fn
    raise LookupError(name)


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
@pytest.mark.parametrize("name", available())
def test_job_matches_reference_sql(spark, request, tmp_path, folder, name):
    root = request.getfixturevalue(folder)
    if name in LARGE:
        assert differing_rows_via_parquet(job(name)(spark, root), reference_sql(name), chat_tables(root), str(tmp_path)) == 0
        return
    got = spark_rows(job(name)(spark, root))
    want = duck_rows(reference_sql(name), chat_tables(root))
    ok, diff = same_multiset(got, want)
    assert ok, f"{name} on {folder}: {len(got)} vs {len(want)} rows\n{diff}"
