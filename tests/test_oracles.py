"""Every query with an independent SQL statement beside its operator matches it.

The statements are written night by night / row by row for DuckDB, in a
different shape from the Spark plans (e.g. generate_series instead of month
segments, FILTER clauses instead of conditional sums).
"""

from __future__ import annotations

import pytest
from oracle import SQL_DIR, assert_same

from staykit.plans import queries as Q

ORACLES = sorted(p.stem for p in SQL_DIR.glob("*.sql"))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", ORACLES)
def test_query_matches_sql(spark, data_root, scale, name):
    loc = f"{data_root}/{scale}"
    sql = (SQL_DIR / f"{name}.sql").read_text()
    assert_same(getattr(Q, name)(spark, loc), sql, loc)
