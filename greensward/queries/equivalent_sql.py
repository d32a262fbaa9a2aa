"""DuckDB SQL reference implementations of the non-spatial queries.

They read the raw tables as views of the same names and share no code with the Spark jobs, so
tests can use them to verify the Spark results independently.
"""

_SHAPES = """
shapes AS (
    SELECT geometry, geometry ->> '$.type' AS geometry_kind,
           len(regexp_extract_all(geometry, '\\[\\s*-?[0-9]')) AS position_count
    FROM (SELECT DISTINCT CASE WHEN json_valid(geometry) THEN geometry END AS geometry
          FROM ({source}))
)"""

_ZONES = f"""{_SHAPES.format(source="SELECT geometry FROM tract_features")},
zones AS (
    SELECT geoid, state AS state_fips, county AS county_fips, tract AS tract_code,
           basename AS tract_basename, name AS tract_name, arealand AS area_land_m2_raw,
           areawater AS area_water_m2_raw, geometry_kind, position_count
    FROM tract_features LEFT JOIN shapes USING (geometry)
)"""

_CELLS = """
matrices AS (
    SELECT DISTINCT * EXCLUDE (body),
           TRY_CAST(TRY_CAST(body AS JSON) AS VARCHAR[][]) AS matrix
    FROM survey_responses
),
replies AS (
    SELECT *, CASE
        WHEN http_status IS DISTINCT FROM 200 THEN 'bad_status'
        WHEN matrix IS NULL OR list_count(matrix) < len(matrix) THEN 'unreadable'
        WHEN len(matrix) < 2 THEN 'no_rows'
        WHEN NOT list_has_all(matrix[1], ['B01003_001E', 'B19013_001E', 'B25003_001E',
                                          'B25003_003E', 'state', 'county', 'tract'])
            THEN 'missing_columns'
        ELSE 'usable' END AS verdict
    FROM matrices
),
cells AS (
    SELECT response_id, CAST(row_no AS INTEGER) AS row_no, survey_year, fetched_at,
           line[list_position(head, 'state')] AS state,
           line[list_position(head, 'county')] AS county,
           line[list_position(head, 'tract')] AS tract,
           line[list_position(head, 'B01003_001E')] AS total_pop,
           line[list_position(head, 'B19013_001E')] AS med_income,
           line[list_position(head, 'B25003_001E')] AS housing_total,
           line[list_position(head, 'B25003_003E')] AS renter_units
    FROM (SELECT response_id, survey_year, fetched_at, matrix[1] AS head,
                 unnest(matrix[2:]) AS line, unnest(range(1, len(matrix))) AS row_no
          FROM replies WHERE verdict = 'usable')
),
keyed_cells AS (
    SELECT *, state || county || tract AS geoid
    FROM cells WHERE state <> '' AND county <> '' AND tract <> ''
)"""

_ATTRIBUTES = f"""{_CELLS},
numbers AS (
    SELECT survey_year, geoid, state, county, tract, response_id, fetched_at,
           list_transform([total_pop, med_income, housing_total, renter_units], lambda cell:
               CASE WHEN regexp_full_match(
                             cell, ' *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *')
                         AND isfinite(TRY_CAST(cell AS DOUBLE))
                         AND TRY_CAST(cell AS DOUBLE) NOT IN (-666666666, -999999999)
                    THEN TRY_CAST(cell AS DOUBLE) END) AS n
    FROM keyed_cells
    QUALIFY row_number() OVER (PARTITION BY survey_year, geoid
                               ORDER BY fetched_at DESC, response_id DESC, row_no DESC) = 1
),
yearly AS (
    SELECT * EXCLUDE (n),
           CASE WHEN n[1] = floor(n[1]) THEN TRY_CAST(n[1] AS BIGINT) END AS total_pop,
           n[2] AS med_income,
           CASE WHEN n[3] = floor(n[3]) THEN TRY_CAST(n[3] AS BIGINT) END AS housing_total,
           CASE WHEN n[4] = floor(n[4]) THEN TRY_CAST(n[4] AS BIGINT) END AS renter_units,
           CASE WHEN housing_total > 0 THEN renter_units / housing_total * 100 END AS pct_renter
    FROM numbers
),
attributes AS (
    SELECT * EXCLUDE (survey_year, response_id, fetched_at) FROM yearly WHERE survey_year = 2024
),
measures AS (
    SELECT survey_year, geoid,
           unnest(['total_pop', 'med_income', 'housing_total', 'renter_units', 'pct_renter'])
               AS column_name,
           unnest([total_pop, med_income, housing_total, renter_units, pct_renter]) AS value
    FROM yearly
)"""

_IS_PARK = "coalesce(tags['leisure'] IN ('park', 'recreation_ground'), false)"

PREPARE_ZONES = f"WITH {_ZONES} SELECT * FROM zones"

CLEAN_ATTRIBUTES = f"WITH {_ATTRIBUTES} SELECT * FROM attributes"

READ_HEADER_MATRIX = f"WITH {_CELLS} SELECT * FROM cells"

ENRICH_ZONES = f"""
WITH {_ZONES}, {_ATTRIBUTES}
SELECT z.* EXCLUDE (geometry_kind, position_count), a.* EXCLUDE (geoid),
       coalesce(total_pop > 0, false) AS has_population,
       med_income IS NOT NULL AS has_income_data,
       CASE WHEN NOT has_population THEN 'zero_population'
            WHEN NOT has_income_data THEN 'missing_income'
            ELSE 'usable' END AS tract_data_status,
       geometry_kind, position_count
FROM (SELECT DISTINCT * FROM zones) z LEFT JOIN attributes a ON a.geoid = z.geoid
WHERE z.geoid IN (SELECT geoid FROM (SELECT DISTINCT * FROM tract_features)
                  GROUP BY geoid HAVING count(*) = 1)
"""

SURVEY_DOWNLOAD_AUDIT = f"""
WITH {_CELLS}
SELECT survey_year, state, county, count(*) AS reply_count,
       count(*) FILTER (verdict = 'bad_status') AS bad_status,
       count(*) FILTER (verdict = 'unreadable') AS unreadable,
       count(*) FILTER (verdict = 'no_rows') AS no_rows,
       count(*) FILTER (verdict = 'missing_columns') AS missing_columns,
       count(*) FILTER (verdict = 'usable') AS usable,
       max(fetched_at) FILTER (verdict = 'usable') AS last_usable_at,
       last(verdict ORDER BY fetched_at, response_id) <> 'usable' AS needs_retry
FROM replies GROUP BY ALL
"""

FILTER_REGION = f"""
WITH {_ZONES}, {_ATTRIBUTES}
SELECT 'zones' AS dataset, geoid, tract_name, position_count
FROM zones WHERE state_fips = '55' AND county_fips = '025'
UNION ALL BY NAME
SELECT 'attributes' AS dataset, geoid, total_pop, med_income
FROM attributes WHERE state = '55' AND county = '025'
"""

FILTER_BY_TAGS = f"""
WITH {_SHAPES.format(source="SELECT geometry FROM tagged_features")}
SELECT element, id, place_id, tags['name'] AS name, tags['leisure'] AS leisure,
       tags['access'] AS access, tags['operator'] AS operator, tags['landuse'] AS landuse,
       geometry_kind
FROM tagged_features LEFT JOIN shapes USING (geometry)
WHERE {_IS_PARK} OR tags['landuse'] = 'recreation_ground'
"""

CHECK_ONE_TO_ONE = f"""
WITH {_CELLS}
SELECT 'zones' AS side, geoid, count(*) AS row_count, count(DISTINCT t) AS variant_count
FROM tract_features t GROUP BY geoid HAVING count(*) > 1
UNION ALL
SELECT 'attributes', geoid, count(*),
       count(DISTINCT [total_pop, med_income, housing_total, renter_units])
FROM keyed_cells WHERE survey_year = 2024 GROUP BY geoid HAVING count(*) > 1
"""

DUPLICATE_KEY_COUNT = """
SELECT 'zones' AS layer, count(*) - count(DISTINCT geoid) AS duplicate_keys FROM tract_features
UNION ALL
SELECT 'features', count(*) - count(DISTINCT (element, id)) FROM tagged_features
"""

UNMATCHED_ZONES = f"""
WITH {_ATTRIBUTES}
SELECT DISTINCT geoid, 'zones_only' AS found_in, CAST(NULL AS BIGINT) AS total_pop
FROM tract_features ANTI JOIN attributes USING (geoid)
UNION ALL
SELECT geoid, 'attributes_only', total_pop FROM attributes ANTI JOIN tract_features USING (geoid)
"""

DESCRIBE_NUMERIC = f"""
WITH {_ATTRIBUTES}
SELECT survey_year, column_name, count(value) AS value_count,
       count(*) - count(value) AS null_count, avg(value) AS mean, stddev_samp(value) AS std_dev,
       min(value) AS min_value, quantile_cont(value, 0.25) AS p25, median(value) AS p50,
       quantile_cont(value, 0.75) AS p75, max(value) AS max_value
FROM measures GROUP BY ALL
"""

EXTREME_VALUES = f"""
WITH {_ATTRIBUTES},
ranked AS (
    SELECT *,
           row_number() OVER (PARTITION BY column_name ORDER BY value NULLS LAST, geoid) AS place,
           count(*) OVER (PARTITION BY column_name) AS total,
           count(value) OVER (PARTITION BY column_name) AS known
    FROM measures WHERE survey_year = 2024
),
listed AS (
    SELECT 'smallest' AS list_name, * FROM ranked WHERE place <= 5
    UNION ALL SELECT 'largest', * FROM ranked WHERE place > total - 5
    UNION ALL SELECT 'largest_known', * FROM ranked WHERE place > known - 5 AND place <= known
)
SELECT column_name, list_name,
       CAST(row_number() OVER (PARTITION BY column_name, list_name ORDER BY place) AS INTEGER)
           AS list_position,
       geoid, value
FROM listed
"""

PROBLEM_ROWS = f"""
WITH {_ATTRIBUTES},
joined AS (
    SELECT t.geoid, total_pop, med_income, a.geoid IS NULL AS is_unmatched
    FROM tract_features t LEFT JOIN attributes a ON a.geoid = t.geoid
),
listed AS (
    SELECT 'preview' AS list_name, 5 AS shown, * FROM joined
    UNION ALL SELECT 'unmatched', 10, * FROM joined WHERE is_unmatched
    UNION ALL SELECT 'zero_population', 10, * FROM joined WHERE total_pop = 0
    UNION ALL SELECT 'missing_income', 10, * FROM joined WHERE med_income IS NULL
)
SELECT list_name,
       CAST(row_number() OVER (PARTITION BY list_name ORDER BY geoid) AS INTEGER) AS list_position,
       geoid, total_pop, med_income, count(*) OVER (PARTITION BY list_name) AS match_count
FROM listed QUALIFY list_position <= shown
"""

INCOME_CHOROPLETH = f"""
WITH {_ATTRIBUTES}
SELECT geoid, med_income,
       (med_income - min(med_income) OVER ())
           / coalesce(nullif(max(med_income) OVER () - min(med_income) OVER (), 0), 1) AS shade,
       CASE WHEN med_income IS NULL THEN 'No population / no data' END AS no_data_label
FROM tract_features JOIN attributes USING (geoid)
"""

MERGE_FEATURE_EDITS = f"""
WITH stored AS (
    SELECT * FROM tagged_features
    QUALIFY row_number() OVER (PARTITION BY element, id ORDER BY version DESC, place_id) = 1
),
best AS (
    SELECT * FROM feature_edits
    QUALIFY row_number() OVER (PARTITION BY element, id ORDER BY version DESC, edit_id DESC) = 1
),
winning AS (
    SELECT best.* FROM best LEFT JOIN stored USING (element, id)
    WHERE stored.version IS NULL OR stored.version < best.version
),
merged AS (
    SELECT * FROM winning WHERE edit_type <> 'delete'
    UNION ALL BY NAME
    SELECT * FROM stored ANTI JOIN winning USING (element, id)
),
{_SHAPES.format(source="SELECT geometry FROM merged")}
SELECT element, id, version, place_id, edit_id, tags['name'] AS name, tags['leisure'] AS leisure,
       srid, geometry_kind, position_count
FROM merged LEFT JOIN shapes USING (geometry)
"""

STREAM_SURVEY_UPSERT = f"""
WITH {_ATTRIBUTES}
SELECT survey_year, geoid, total_pop, med_income, housing_total, renter_units, pct_renter,
       response_id, fetched_at
FROM yearly
"""

STREAM_PARK_HISTORY = f"""
WITH versions AS (
    SELECT element, id, version, edit_type, edit_type <> 'delete' AND {_IS_PARK} AS is_park,
           tags['name'] AS name, edited_at AS valid_from
    FROM feature_edits
    QUALIFY row_number() OVER (PARTITION BY element, id, version ORDER BY edit_id DESC) = 1
)
SELECT *, lead(valid_from) OVER (PARTITION BY element, id ORDER BY version) AS valid_to,
       version = max(version) OVER (PARTITION BY element, id) AS is_current
FROM versions QUALIFY bool_or(is_park) OVER (PARTITION BY element, id)
"""

STREAM_EDIT_ACTIVITY = f"""
SELECT place_id, CAST(make_timestamp(epoch_us(edited_at)) AS DATE) AS edit_date,
       count(*) AS edit_count,
       count(*) FILTER (edit_type = 'create') AS creates,
       count(*) FILTER (edit_type = 'modify') AS modifies,
       count(*) FILTER (edit_type = 'delete') AS deletes,
       count(*) FILTER ({_IS_PARK}) AS park_edits,
       count(*) FILTER (epoch_us(received_at) - epoch_us(edited_at) > 86400e6) AS late_edits
FROM (SELECT DISTINCT ON (edit_id) * FROM feature_edits) GROUP BY ALL
"""
