"""Every query with reference SQL returns the same rows and column types as that SQL.

The SQL is an independent DuckDB formulation of each query, run over the
same Parquet tables. Both the regular tables and the odd-rows copy (nulls,
repeated rows and keys) are checked.
"""

from __future__ import annotations

import pytest

from conftest import assert_same_rows, duck, tables_dir
from seatwise.plans import reference_sql, reference_sql_names
from seatwise.plans import table_queries

DUCK_TO_SPARK = {
    "INTEGER": "int",
    "BIGINT": "bigint",
    "VARCHAR": "string",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
    "TIMESTAMP": "timestamp",
}

NAMES = reference_sql_names()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_query_matches_reference_sql(spark, name, scale):
    folder = tables_dir(scale)
    df = getattr(table_queries, name)(spark, folder)
    rel = duck(folder).sql(reference_sql(name))
    assert df.columns == list(rel.columns)
    assert [t for _, t in df.dtypes] == [DUCK_TO_SPARK[str(t)] for t in rel.types]
    assert_same_rows(df.collect(), rel.fetchall())


def test_every_reference_sql_has_a_query():
    missing = [n for n in NAMES if not hasattr(table_queries, n)]
    assert not missing
