"""DuckDB reference queries over the input tables for selected jobs under the default rules.

The jobs do not use these queries. They are an independent, declarative definition that tests
compare job output against. Only jobs with exact results are covered, so no rounding is involved.
"""

from importlib.resources import files

_GEOMETRY_CTES = (
    files(__package__).joinpath("plane_geometry.sql").read_text(encoding="utf-8")
)
_MENTIONS_KEYWORD = "lower(uperm) LIKE '%comercio%'"
_IS_PERMITTED = f"zona IN (SELECT zona FROM zones WHERE {_MENTIONS_KEYWORD})"
_CLOSED_ZONE_GIDS = "SELECT other_gid FROM touching WHERE layer = 'service_buffers'"


def _with_geometry_ctes(*layer_pairs: tuple[str, str]) -> str:
    values_sql = ", ".join(map(str, layer_pairs or [("", "")]))
    return (
        f"WITH compared(layer, other_layer) AS (VALUES {values_sql}),\n{_GEOMETRY_CTES}"
    )


PERMITTED_USE_FILTER = f"SELECT gid, zona, uperm FROM zones WHERE {_MENTIONS_KEYWORD}"

DISTINCT_ZONE_CODES = f"SELECT DISTINCT zona FROM zones WHERE {_MENTIONS_KEYWORD}"

ZONES_WITH_PERMITTED_CODES = f"SELECT gid, zona, uperm FROM zones WHERE {_IS_PERMITTED}"

BLOCK_ATTRIBUTES = "SELECT gid AS manzana_id, total_pers AS poblacion FROM blocks"

PERMITTED_ZONE_CODES = f"""
SELECT zona, count(*) FILTER ({_MENTIONS_KEYWORD}) AS n_matching, count(*) AS n_zones,
    count(DISTINCT town_id) AS n_towns
FROM zones
WHERE {_IS_PERMITTED}
GROUP BY zona
"""

PERMITTED_USE_TERMS = r"""
WITH words AS (
    SELECT zona,
        unnest(list_distinct(regexp_extract_all(lower(nfc_normalize(uperm)), '\p{L}+'))) AS word
    FROM zones
)
SELECT word, sum(n)::BIGINT AS n_zones, count(zona) AS n_codes,
    coalesce(sum(code_size), 0)::BIGINT AS n_admitted
FROM (SELECT word, zona, count(*) AS n FROM words GROUP BY word, zona)
LEFT JOIN (SELECT zona, count(*) AS code_size FROM zones GROUP BY zona) USING (zona)
GROUP BY word
"""

ZONES_WITHOUT_SERVICES = f"""{_with_geometry_ctes(("service_buffers", "zones"))}
SELECT gid, town_id, zona, uperm, gid IN (SELECT gid FROM usable WHERE layer = 'zones') AS is_usable
FROM zones
WHERE {_IS_PERMITTED} AND gid NOT IN ({_CLOSED_ZONE_GIDS})
"""

PARCEL_ZONE_PAIRS = f"""{_with_geometry_ctes(("parcels", "zones"))}
SELECT touching.gid AS parcel_gid, other_gid AS zone_gid, zona
FROM touching JOIN zones ON zones.gid = other_gid
"""

PARCEL_BLOCK_PAIRS = f"""{_with_geometry_ctes(("parcels", "blocks"))}
SELECT touching.gid AS predio_id, other_gid AS manzana_id, total_pers AS poblacion
FROM touching JOIN blocks ON blocks.gid = other_gid
"""

ELIGIBLE_PARCELS = f"""{_with_geometry_ctes(("service_buffers", "zones"), ("parcels", "zones"))}
SELECT gid, town_id, roll, land_use, appraisal, count(*) AS n_zones
FROM touching JOIN parcels USING (gid)
WHERE layer = 'parcels'
    AND other_gid IN (SELECT gid FROM zones WHERE {_IS_PERMITTED} AND gid NOT IN ({_CLOSED_ZONE_GIDS}))
    AND gid NOT IN (SELECT gid FROM service_gaps WHERE dist <= 200)
GROUP BY gid, town_id, roll, land_use, appraisal
"""

SERVICES_IN_REACH = f"""{_with_geometry_ctes()}
SELECT gid, count(*) FILTER (dist <= 500) AS n_500, count(*) FILTER (dist <= 1000) AS n_1000,
    count(*) FILTER (dist <= 5000) AS n_5000
FROM usable LEFT JOIN service_gaps USING (gid)
WHERE layer = 'parcels'
GROUP BY gid
"""

CATCHMENT_POPULATION = f"""{_with_geometry_ctes(("parcels", "blocks"), ("parcel_buffers", "blocks"))}
SELECT usable.gid, count(blocks.gid) AS n_blocks, sum(total_pers)::BIGINT AS pop
FROM usable
LEFT JOIN (SELECT DISTINCT gid, other_gid FROM touching) AS reached ON reached.gid = usable.gid
LEFT JOIN blocks ON blocks.gid = other_gid
WHERE layer = 'parcels'
GROUP BY usable.gid
"""
