import pytest

from helpers import chat_tables, duck_rows, same_multiset, spark_rows
from parley.plans import summary as plans
from parley.plans.sql import reference_sql


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_summary_matches_join_first_sql(spark, request, folder):
    root = request.getfixturevalue(folder)
    got = spark_rows(plans.conversation_summary(spark, root))
    want = duck_rows(reference_sql("conversation_summary"), chat_tables(root))
    ok, diff = same_multiset(got, want)
    assert ok, diff
