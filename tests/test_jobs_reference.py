"""Every job that has reference SQL, compared with DuckDB over the same tables."""

import os

import pytest

from eventflow.plans import cells, feed, pairs, reference_sql, service, text, topic
from tests import oracle

JOBS = {name: fn for m in (feed, pairs, text, topic, cells, service)
        for name, fn in vars(m).items() if callable(fn) and name in reference_sql.BY_QUERY}
JOBS["code_files_stream"] = feed.code_files


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def base(request, data_dir):
    return os.path.join(data_dir, request.param)


@pytest.mark.parametrize("name", sorted(reference_sql.BY_QUERY))
def test_job_matches_reference_sql(spark, base, name):
    con = oracle.duck(base)
    got = oracle.rows_of_spark(JOBS[name](spark, base))
    want = oracle.rows_of_duck(con, reference_sql.BY_QUERY[name])
    assert not oracle.diff(got, want), oracle.diff(got, want)


def test_sorted_amounts_come_in_order(spark, data_dir):
    base = os.path.join(data_dir, "sf0.01")
    got = [(r.amount, r.seq) for r in pairs.sorted_amounts(spark, base).collect()]
    assert got == sorted(got)
