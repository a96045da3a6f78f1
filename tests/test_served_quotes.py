"""The serving queries with a quickly fitted model in place of the default one."""

import os

import pytest

from tests.conftest import check_against_sql
from tripframe.plans import cleaning, explore


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_routes_and_imputed_trips_match_sql(spark, folder, request):
    d = request.getfixturevalue(folder)
    check_against_sql(spark, d, explore.route_fares, explore.ROUTE_FARES_SQL)
    check_against_sql(spark, d, cleaning.clean_trips_imputed, cleaning.CLEAN_TRIPS_IMPUTED_SQL)
