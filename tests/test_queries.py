"""Test snapshot queries against their reference SQL and on empty tables."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pyarrow as pa
import pytest

from adfunnel.operators.skew import MIN_CHUNK_ROWS_CONF
from adfunnel.queries import (
    alerts_sql,
    ingest_sql,
    reports_sql,
    rollups_sql,
    streams_sql,
    users_sql,
)
from adfunnel.queries.catalog import QUERIES
from tests.compare import assert_same_table, run_sql

SQL_STATEMENTS = {
    name: getattr(module, name.upper())
    for module in (
        ingest_sql,
        rollups_sql,
        reports_sql,
        alerts_sql,
        users_sql,
        streams_sql,
    )
    for name in QUERIES
    if hasattr(module, name.upper())
}


@pytest.fixture(scope="module")
def results(request, spark) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected cases in a thread pool, since one small query leaves most cores idle."""
    small_chunk_session = spark.newSession()
    small_chunk_session.conf.set(MIN_CHUNK_ROWS_CONF, "4")
    sessions = {"sample": spark, "awkward": small_chunk_session, "empty": spark}
    data_dirs = {
        snapshot: request.getfixturevalue(f"{snapshot}_dir") for snapshot in sessions
    }

    def run_query(snapshot: str, name: str) -> pa.Table:
        return QUERIES[name](sessions[snapshot], data_dirs[snapshot]).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["snapshot"], case["name"]): pool.submit(run_query, **case)
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", SQL_STATEMENTS)
@pytest.mark.parametrize("snapshot", ["sample", "awkward"])
def test_query_matches_reference_sql(request, results, snapshot, name):
    expected = run_sql(request.getfixturevalue(f"{snapshot}_dir"), SQL_STATEMENTS[name])
    assert expected.num_rows > 0
    assert_same_table(results[snapshot, name].result(), expected)


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("snapshot", ["empty"])
def test_query_handles_empty_tables(results, snapshot, name):
    expected_row_count = 12 if name == "detector_backtest" else 0
    assert results[snapshot, name].result().num_rows == expected_row_count


def test_every_query_is_documented():
    docs = (Path(__file__).parents[1] / "docs" / "queries.md").read_text(
        encoding="utf-8"
    )
    assert [
        name
        for name, query in QUERIES.items()
        if f"| `{name}` | {query.__doc__} |" not in docs
    ] == []
