"""Every query with reference SQL returns the same rows as DuckDB running that SQL.

The SQL in ``postlens.plans.reference_sql`` states each result independently of
the Spark plans; both run over the same tables, the small scale and the copy
with nulls, repeated rows and repeated keys.
"""

from __future__ import annotations

import pandas as pd
import pytest

from conftest import rows_of
from postlens.plans import queries as Q
from postlens.plans import reference_sql
from postlens.streaming import jobs as STREAM

SQL = reference_sql.all_queries()


def _query(name: str):
    return getattr(Q, name, None) or getattr(STREAM, name)


@pytest.mark.parametrize("folder", ["small", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_query_matches_reference_sql(spark, duckdb_views, small_dir, odd_dir, folder, name):
    data_dir = small_dir if folder == "small" else odd_dir
    found, sql = _query(name)(spark, data_dir), duckdb_views(data_dir).execute(SQL[name])
    assert found.columns == [c[0] for c in sql.description]
    # Rows as Python objects: pandas would turn large integers beside a NULL into floats.
    got, want = (pd.DataFrame([tuple(r) for r in rows], columns=found.columns, dtype=object)
                 for rows in (found.collect(), sql.fetchall()))
    got_rows, want_rows = rows_of(got), rows_of(want)
    assert len(got_rows) == len(want_rows)
    mismatched = [(g, w) for g, w in zip(got_rows, want_rows) if g != w]
    assert not mismatched, mismatched[:3]
