"""Test jobs against their equivalent SQL statements on the sample tables."""

import duckdb
import pytest

from plotscout.plans import equivalent_sql as sql
from plotscout.plans import proximity, steps, zoning
from plotscout.sources.layers import LAYERS
from tests.checks import assert_same_rows

STATEMENTS = {
    steps.permitted_use_filter: sql.PERMITTED_USE_FILTER,
    steps.distinct_zone_codes: sql.DISTINCT_ZONE_CODES,
    steps.zone_code_semi_join: sql.ZONES_WITH_PERMITTED_CODES,
    steps.block_attributes: sql.BLOCK_ATTRIBUTES,
    zoning.permitted_zone_codes: sql.PERMITTED_ZONE_CODES,
    zoning.permitted_use_terms: sql.PERMITTED_USE_TERMS,
    zoning.zones_without_services: sql.ZONES_WITHOUT_SERVICES,
    zoning.eligible_parcels: sql.ELIGIBLE_PARCELS,
    proximity.parcel_zone_pairs: sql.PARCEL_ZONE_PAIRS,
    proximity.parcel_block_pairs: sql.PARCEL_BLOCK_PAIRS,
    proximity.services_in_reach: sql.SERVICES_IN_REACH,
    proximity.catchment_population: sql.CATCHMENT_POPULATION,
}


@pytest.mark.parametrize("job", STATEMENTS)
def test_job_matches_equivalent_sql(spark, data_dir, job):
    source_dir = data_dir / "sf0.01"
    with duckdb.connect() as conn:
        for name in LAYERS:
            conn.read_parquet(str(source_dir / f"{name}.parquet")).create_view(name)
        expected = conn.sql(STATEMENTS[job])
        actual = job(spark, str(source_dir))
        assert actual.columns == expected.columns
        assert_same_rows(actual.collect(), expected.fetchall())
