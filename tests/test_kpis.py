from __future__ import annotations

import pytest
from oracle import assert_same, read_sql

from staykit.plans import queries as Q


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_monthly_kpis_matches_night_by_night_sql(spark, data_root, scale):
    loc = f"{data_root}/{scale}"
    assert_same(Q.monthly_kpis(spark, loc), read_sql("monthly_kpis"), loc)
