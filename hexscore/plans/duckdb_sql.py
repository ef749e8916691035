"""The results of the jobs written as DuckDB SQL over the input tables.

Each constant is one statement that states what the job of the same name
returns, run with every input table registered as a view under its own name
(``zones``, ``target_list``, ``listings``, ``places``, ``buildings``,
``light_tiles``, ``population_tiles``).  The tests compare the Spark jobs
with them.  They are written for clarity, not speed: point-in-polygon is a
plain bounding-box join followed by an even-odd crossing count.

The statements use the default parameters of the jobs (run ``r00_full``).
"""

from __future__ import annotations

RUN = "r00_full"

# Cleaned non-blank lines of one target file.
_LINES = """
lines AS (
  SELECT line_no, v FROM (
    SELECT line_no, lower(regexp_replace(h3, '^\\s+|\\s+$', '', 'g')) AS v
    FROM target_list WHERE run_name = '{run}')
  WHERE v IS NOT NULL AND v <> ''
)"""

# Distinct targets of the run that name a zone.
_TARGETS = _LINES + """,
targets AS (
  SELECT z.cell, z.h3, min(l.line_no) AS first_line, count(*) AS lines
  FROM lines l JOIN zones z ON z.h3 = l.v
  GROUP BY z.cell, z.h3
),
tz AS (SELECT z.* FROM zones z WHERE z.cell IN (SELECT cell FROM targets))"""

# Zones with their bounding boxes.
_ZONE_BOXES = """
zb AS (
  SELECT cell, boundary,
         list_min([v.lng for v in boundary]) AS min_lng, list_max([v.lng for v in boundary]) AS max_lng,
         list_min([v.lat for v in boundary]) AS min_lat, list_max([v.lat for v in boundary]) AS max_lat
  FROM {zones}
)"""


def _crossings(px: str, py: str, ring: str = "z.boundary") -> str:
    """Number of ring edges a ray from (px, py) towards +lng crosses."""
    a = f"{ring}[i]"
    b = f"{ring}[(i % len({ring})) + 1]"
    return (
        f"len(list_filter(range(1, len({ring}) + 1), lambda i: "
        f"(({a}.lat > {py}) <> ({b}.lat > {py})) AND "
        f"({px} < ({b}.lng - {a}.lng) * ({py} - {a}.lat) / ({b}.lat - {a}.lat) + {a}.lng)))"
    )


def _on_edge(px: str, py: str, ring: str = "z.boundary") -> str:
    a = f"{ring}[i]"
    b = f"{ring}[(i % len({ring})) + 1]"
    return (
        f"len(list_filter(range(1, len({ring}) + 1), lambda i: "
        f"(({b}.lng - {a}.lng) * ({py} - {a}.lat) - ({b}.lat - {a}.lat) * ({px} - {a}.lng)) = 0 AND "
        f"{px} BETWEEN least({a}.lng, {b}.lng) AND greatest({a}.lng, {b}.lng) AND "
        f"{py} BETWEEN least({a}.lat, {b}.lat) AND greatest({a}.lat, {b}.lat))) > 0"
    )


def _cell_of(points: str, key: str, px: str, py: str, strict: bool = False) -> str:
    """``key`` columns of ``points`` with the (smallest) zone of zb containing (px, py)."""
    test = f"{_crossings('p.' + px, 'p.' + py)} % 2 = 1"
    if strict:
        test += f" AND NOT {_on_edge('p.' + px, 'p.' + py)}"
    return f"""
  SELECT {key}, min(z.cell) AS cell FROM {points} p JOIN zb z
    ON p.{px} BETWEEN z.min_lng AND z.max_lng AND p.{py} BETWEEN z.min_lat AND z.max_lat
   AND {test}
  GROUP BY ALL"""


TARGETS_READ = f"""
WITH {_TARGETS.format(run=RUN)}
SELECT cell, h3, first_line, lines FROM targets
"""

_HEX_VALUE = "CASE WHEN regexp_full_match(v, '[0-9a-f]{15}') THEN ('0x' || v)::BIGINT END"

TARGETS_VALIDATE = f"""
WITH {_LINES.format(run='r00_retry')},
checked AS (
  SELECT line_no, v, {_HEX_VALUE} AS x FROM lines
),
bad AS (
  SELECT line_no, v AS value,
    CASE WHEN x IS NULL OR ((x >> 59) & 15) <> 1 THEN 'invalid'
         WHEN ((x >> 52) & 15) <> 7 THEN 'resolution'
         WHEN v NOT IN (SELECT h3 FROM zones) THEN 'unknown' END AS problem
  FROM checked
)
SELECT line_no, value, problem FROM bad WHERE problem IS NOT NULL
UNION ALL
SELECT NULL::BIGINT, NULL::VARCHAR, 'empty' WHERE (SELECT count(*) FROM lines) = 0
"""

CELL_RESOLUTION = f"""
WITH c AS (
  SELECT line_no, lower(regexp_replace(h3, '^\\s+|\\s+$', '', 'g')) AS v FROM target_list
), x AS (SELECT line_no, {_HEX_VALUE} AS x FROM c)
SELECT line_no, CASE WHEN ((x >> 59) & 15) = 1 THEN ((x >> 52) & 15)::INTEGER END AS resolution FROM x
"""

CELL_CENTRES = f"""
WITH {_TARGETS.format(run=RUN)}
SELECT t.cell, t.h3, z.center_lat AS lat, z.center_lng AS lng FROM targets t JOIN zones z USING (cell)
"""

CELL_BOUNDARIES = f"""
WITH {_TARGETS.format(run=RUN)}, {_ZONE_BOXES.format(zones='tz')}
SELECT cell, boundary, min_lng, max_lng, min_lat, max_lat FROM zb
"""

TARGET_BOUNDS = f"""
WITH {_TARGETS.format(run=RUN)}
SELECT min(center_lat) - 0.05 AS min_lat, max(center_lat) + 0.05 AS max_lat,
       min(center_lng) - 0.05 AS min_lng, max(center_lng) + 0.05 AS max_lng
FROM tz HAVING count(*) > 0
"""

BUILDING_CELLS = f"""
WITH {_ZONE_BOXES.format(zones='zones')},
b AS (SELECT row_number() OVER () AS id, latitude, longitude FROM buildings),
assigned AS ({_cell_of('b', 'p.id', 'longitude', 'latitude')})
SELECT a.cell, count(*) AS points FROM b LEFT JOIN assigned a USING (id) GROUP BY a.cell
"""

_KEPT_BUILDINGS = _TARGETS.format(run=RUN) + "," + _ZONE_BOXES.format(zones="tz") + f""",
b AS (
  SELECT row_number() OVER () AS id, latitude, longitude, area_in_meters, confidence FROM buildings
  WHERE confidence >= 0.77 AND NOT isnan(confidence)
),
assigned AS ({_cell_of('b', 'p.id', 'longitude', 'latitude')}),
kept AS (SELECT a.cell, b.latitude, b.longitude, b.area_in_meters, b.confidence FROM b JOIN assigned a USING (id))"""

BUILDINGS_IN_TARGETS = f"""
WITH {_KEPT_BUILDINGS}
SELECT cell, latitude, longitude, area_in_meters, confidence FROM kept
"""

_BUILDING_FEATURES = """
bf AS (
  SELECT t.cell,
         count(k.cell) AS building_count,
         count(k.cell) FILTER (WHERE k.area_in_meters >= 300) AS large_buildings,
         CASE WHEN count(k.cell) = 0 THEN 0.0
              ELSE round_even(100.0::DOUBLE * (count(k.cell) FILTER (WHERE k.area_in_meters >= 300)) / count(k.cell), 2)
         END AS large_buildings_pct,
         CASE WHEN count(k.cell) = 0 THEN 0.0
              ELSE round_even((sum(k.confidence::DECIMAL(38, 12)) / count(k.cell))::DOUBLE, 4) END
           AS avg_building_confidence
  FROM targets t LEFT JOIN kept k USING (cell) GROUP BY t.cell
)"""

BUILDING_FEATURES = f"""
WITH {_KEPT_BUILDINGS}, {_BUILDING_FEATURES}
SELECT cell, building_count, large_buildings, large_buildings_pct, avg_building_confidence FROM bf
"""

_PENDING = """
pending AS (
  SELECT t.cell, c.category FROM targets t
  CROSS JOIN (VALUES ('restaurants'), ('hotels'), ('banks'), ('gas stations')) c(category)
  WHERE NOT EXISTS (SELECT 1 FROM listings l WHERE l.search_cell = t.cell AND l.category = c.category)
)"""

PENDING_SEARCHES = f"""
WITH {_TARGETS.format(run=RUN)}, {_PENDING}
SELECT cell, category FROM pending
"""

RUN_TOTALS = f"""
WITH {_KEPT_BUILDINGS}, {_PENDING}
SELECT (SELECT count(*) FROM targets) AS targets, (SELECT count(*) FROM kept) AS buildings_kept,
       (SELECT count(*) FROM pending) AS pending_tasks
"""

_PLACES_READ = """
places_read AS (
  SELECT t.cell AS search_cell,
         replace(left(p.file_name, len(p.file_name) - len(t.h3) - 5), ' ', '_') AS category_key,
         p.row_no, p.name, p.plus_code, p.hotel_price
  FROM places p JOIN targets t ON suffix(p.file_name, '_' || t.h3 || '.csv')
)"""

PLACES_READ = f"""
WITH {_TARGETS.format(run=RUN)}, {_PLACES_READ}
SELECT * FROM places_read
"""

CATEGORY_COVERAGE = f"""
WITH {_TARGETS.format(run=RUN)}, {_PLACES_READ}
SELECT search_cell, category_key, count(*) AS rows,
       category_key IN ('restaurants', 'hotels', 'banks', 'gas_stations') AS standard
FROM places_read GROUP BY ALL
"""

# Code digits of the Open Location Code alphabet, in value order.
_ALPHABET = "23456789CFGHJMPQRVWX"
_A = f"[{_ALPHABET}]"

_TOKEN_KIND = f"""
  CASE WHEN token IS NULL THEN 'missing'
       WHEN regexp_full_match(upper(token), '{_A}{{8}}\\+({_A}{{2,}})?')
         THEN CASE WHEN strpos('{_ALPHABET}', upper(token[1])) - 1 >= 9
                     OR strpos('{_ALPHABET}', upper(token[2])) - 1 >= 18 THEN 'invalid' ELSE 'full' END
       WHEN regexp_full_match(upper(token), '({_A}{{2}}000000|{_A}{{4}}0000|{_A}{{6}}00)\\+')
         THEN CASE WHEN strpos('{_ALPHABET}', upper(token[1])) - 1 >= 9
                     OR strpos('{_ALPHABET}', upper(token[2])) - 1 >= 18 THEN 'invalid' ELSE 'full' END
       WHEN regexp_full_match(upper(token), '({_A}{{2}}|{_A}{{4}}|{_A}{{6}})?\\+({_A}{{2,}})?') THEN 'short'
       ELSE 'invalid' END"""

_TOKEN = """
  CASE WHEN plus_code IS NULL OR plus_code IN ('nan', 'NaN', 'NA', 'N/A', 'null', 'NULL', 'None', '') THEN NULL
       ELSE nullif(regexp_extract(plus_code, '[^,\\s]+'), '') END"""

PLUS_CODE_PARSE = f"""
WITH t AS (SELECT file_name, row_no, {_TOKEN} AS token FROM places)
SELECT file_name, row_no, token, {_TOKEN_KIND} AS kind FROM t
"""

LISTING_NAMES = """
WITH d AS (SELECT DISTINCT ON (search_cell, category, seq) search_cell, category, seq, label FROM listings),
p AS (SELECT *, dense_rank() OVER (PARTITION BY search_cell, category ORDER BY seq) AS pos FROM d)
SELECT search_cell, category, seq,
       CASE WHEN label IS NULL OR label = '' THEN 'Place ' || pos ELSE label END AS name,
       replace(category, ' ', '_') AS category_key
FROM p
"""

_CODE_TEXT = f"""
  CASE WHEN code_text IS NULL THEN NULL
       WHEN regexp_matches(code_text, '(?i){_A}{{4,8}}\\+{_A}{{2,3}}')
         THEN regexp_replace(regexp_extract(code_text, '(?i){_A}{{4,8}}\\+{_A}{{2,3}}[^\\n]*'), '^\\s+|\\s+$', '', 'g')
       ELSE regexp_replace(replace(code_text, chr(10), ' '), '^\\s+|\\s+$', '', 'g') END"""

LISTING_CODES = f"""
WITH d AS (SELECT DISTINCT ON (search_cell, category, seq) * FROM listings)
SELECT search_cell, category, seq, {_CODE_TEXT} AS plus_code FROM d
"""

_PRICE = """
  CASE WHEN category = 'hotels' THEN
    TRY_CAST(nullif(regexp_replace(list_filter(price_texts, lambda t: strpos(t, '₦') > 0)[1], '[^0-9]', '', 'g'), '')
             AS BIGINT) END"""

LISTING_PRICES = f"""
WITH d AS (SELECT DISTINCT ON (search_cell, category, seq) * FROM listings)
SELECT search_cell, category, seq, {_PRICE} AS hotel_price FROM d
"""

_CLEAN = f"""
d AS (SELECT DISTINCT ON (search_cell, category, seq) * FROM listings),
named AS (
  SELECT *, CASE WHEN label IS NULL OR label = '' THEN 'Place ' || dense_rank() OVER w ELSE label END AS name
  FROM d WINDOW w AS (PARTITION BY search_cell, category ORDER BY seq)
),
by_name AS (
  SELECT * FROM named
  QUALIFY row_number() OVER (PARTITION BY search_cell, category, name ORDER BY seq) = 1
),
parsed AS (SELECT *, {_CODE_TEXT} AS plus_code, {_PRICE} AS hotel_price FROM by_name),
clean AS (
  SELECT search_cell, replace(category, ' ', '_') AS category_key, category, seq, name, plus_code, hotel_price
  FROM parsed
  QUALIFY row_number() OVER (
    PARTITION BY search_cell, category, CASE WHEN plus_code IS NULL OR plus_code = '' THEN name ELSE plus_code END
    ORDER BY seq) = 1
)"""

LISTINGS_DEDUP_NAME = f"""
WITH {_CLEAN}
SELECT search_cell, category, seq, name FROM by_name
"""

LISTINGS_CLEAN = f"""
WITH {_CLEAN}
SELECT search_cell, category_key, seq, name, plus_code, hotel_price FROM clean
"""

DUPLICATE_LISTINGS_REPORT = f"""
WITH {_CLEAN},
r AS (SELECT search_cell, category, count(*) AS rows, count(DISTINCT seq) AS distinct_rows FROM listings GROUP BY ALL),
n AS (SELECT search_cell, category, count(*) AS by_name FROM by_name GROUP BY ALL),
k AS (SELECT search_cell, category, count(*) AS kept FROM clean GROUP BY ALL)
SELECT search_cell, category, rows, rows - distinct_rows AS repeated_rows,
       distinct_rows - by_name AS dropped_by_name, by_name - kept AS dropped_by_code, kept
FROM r JOIN n USING (search_cell, category) JOIN k USING (search_cell, category)
"""

SCRAPE_ACTIVITY_DAILY = """
WITH m AS (
  SELECT category, search_cell, scraped_at,
         max(scraped_at) OVER (PARTITION BY search_cell, category ORDER BY seq
                               RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before_max
  FROM listings
)
SELECT category, CAST(timezone('UTC', scraped_at) AS DATE) AS day, count(*) AS rows,
       count(DISTINCT search_cell) AS searches,
       count(*) FILTER (WHERE scraped_at < before_max) AS late
FROM m GROUP BY ALL
"""

_LIGHT_PIXELS = """
lpx AS (
  SELECT tile_id, r::INTEGER AS r, c::INTEGER AS c, lats[r + 1] AS lat, lngs[c + 1] AS lng, value
  FROM (
    SELECT tile_id, lats, lngs, fill_value, valid_min, valid_max,
           (i - 1) // len(lngs) AS r, (i - 1) % len(lngs) AS c, samples[i] AS value
    FROM light_tiles, range(1, len(samples) + 1) s(i)
  )
  WHERE value IS NOT NULL AND NOT isnan(value)
    AND (fill_value IS NULL OR value <> fill_value)
    AND (valid_min IS NULL OR value >= valid_min)
    AND (valid_max IS NULL OR value <= valid_max)
    AND value >= 0 AND value < 65535
)"""

LIGHT_PIXELS = f"""
WITH {_LIGHT_PIXELS}
SELECT tile_id, r, c, lat, lng, value FROM lpx
"""

_LIGHT_FEATURES = f"""
{_LIGHT_PIXELS},
lp AS (SELECT row_number() OVER () AS id, * FROM lpx),
lassigned AS ({_cell_of('lp', 'p.id', 'lng', 'lat')}),
lf AS (
  SELECT t.cell, avg(lp.value) AS mean_ntl, median(lp.value)::DOUBLE AS median_ntl, max(lp.value) AS max_ntl,
         count(lp.value) AS pixel_count
  FROM targets t LEFT JOIN (lassigned a JOIN lp USING (id)) ON a.cell = t.cell
  GROUP BY t.cell
)"""

LIGHT_FEATURES = f"""
WITH {_TARGETS.format(run=RUN)}, {_ZONE_BOXES.format(zones='tz')}, {_LIGHT_FEATURES}
SELECT cell, mean_ntl, median_ntl, max_ntl, pixel_count FROM lf
"""

_POPULATION_PIXELS = """
ppx AS (
  SELECT source_file, row::INTEGER AS row, col::INTEGER AS col,
         geo.y0 - (row + 0.5) * geo.sy AS lat, geo.x0 + (col + 0.5) * geo.sx AS lng, value
  FROM (
    SELECT source_file, geo, nodata, row0 + (i - 1) // width AS row, col0 + (i - 1) % width AS col,
           samples[i] AS value
    FROM population_tiles, range(1, height * width + 1) s(i)
  )
  WHERE value IS NOT NULL AND NOT isnan(value) AND (nodata IS NULL OR value <> nodata) AND value > 0
)"""

POPULATION_PIXELS = f"""
WITH {_POPULATION_PIXELS}
SELECT source_file, row, col, lat, lng, value FROM ppx
"""

_POPULATION_IN_ZONES = f"""
{_POPULATION_PIXELS},
pin AS ({_cell_of('ppx', 'p.source_file, p.row, p.col, p.value', 'lng', 'lat', strict=True)})"""

POPULATION_IN_ZONES = f"""
WITH {_TARGETS.format(run=RUN)}, {_ZONE_BOXES.format(zones='tz')}, {_POPULATION_IN_ZONES}
SELECT cell, source_file, row, col, value FROM pin
"""

_POPULATION_BY_CELL = """
pop AS (
  SELECT t.cell, coalesce(round_even(sum(p.value), 2), 0.0) AS population
  FROM targets t LEFT JOIN pin p USING (cell) GROUP BY t.cell
)"""

POPULATION_BY_CELL = f"""
WITH {_TARGETS.format(run=RUN)}, {_ZONE_BOXES.format(zones='tz')}, {_POPULATION_IN_ZONES}, {_POPULATION_BY_CELL}
SELECT cell, population FROM pop
"""

POPULATION_PREVIEW = f"""
WITH {_TARGETS.format(run=RUN)}, {_ZONE_BOXES.format(zones='tz')}, {_POPULATION_IN_ZONES}, {_POPULATION_BY_CELL}
SELECT cell, population FROM pop ORDER BY cell LIMIT 5
"""

POPULATION_WINDOWS = f"""
WITH {_TARGETS.format(run=RUN)}, {_ZONE_BOXES.format(zones='tz')},
files AS (
  SELECT source_file, any_value(geo) AS geo, max(row0 + height) AS rows, max(col0 + width) AS cols
  FROM population_tiles GROUP BY source_file
),
w AS (
  SELECT z.cell, f.source_file,
    least(greatest(floor((f.geo.y0 - z.max_lat) / f.geo.sy), 0), f.rows)::INTEGER AS row_start,
    least(greatest(ceil((f.geo.y0 - z.min_lat) / f.geo.sy), 0), f.rows)::INTEGER AS row_end,
    least(greatest(floor((z.min_lng - f.geo.x0) / f.geo.sx), 0), f.cols)::INTEGER AS col_start,
    least(greatest(ceil((z.max_lng - f.geo.x0) / f.geo.sx), 0), f.cols)::INTEGER AS col_end
  FROM zb z CROSS JOIN files f
)
SELECT * FROM w WHERE row_end > row_start AND col_end > col_start
"""

RASTER_TILE_CHECK = """
WITH lshape AS (
  SELECT 'light' AS kind, 'shape' AS problem, tile_id FROM light_tiles WHERE len(samples) <> len(lats) * len(lngs)
), pshape AS (
  SELECT 'population', 'shape', tile_id FROM population_tiles WHERE len(samples) <> height * width
), lpos AS (
  SELECT tile_id, lat, lng FROM light_tiles, unnest(lats) a(lat), unnest(lngs) b(lng)
), lover AS (
  SELECT DISTINCT 'light', 'overlap', a.tile_id FROM lpos a JOIN lpos b
    ON a.lat = b.lat AND a.lng = b.lng AND b.tile_id < a.tile_id
), ppos AS (
  SELECT tile_id, source_file, row0 + (i - 1) // width AS row, col0 + (i - 1) % width AS col
  FROM population_tiles, range(1, height * width + 1) s(i)
), pover AS (
  SELECT DISTINCT 'population', 'overlap', a.tile_id FROM ppos a JOIN ppos b
    ON a.source_file = b.source_file AND a.row = b.row AND a.col = b.col AND b.tile_id < a.tile_id
)
SELECT * FROM lshape UNION ALL SELECT * FROM pshape UNION ALL SELECT * FROM lover UNION ALL SELECT * FROM pover
"""

# Statements by job name.
STATEMENTS = {
    "targets_read": TARGETS_READ,
    "targets_validate": TARGETS_VALIDATE,
    "cell_resolution": CELL_RESOLUTION,
    "cell_centres": CELL_CENTRES,
    "cell_boundaries": CELL_BOUNDARIES,
    "target_bounds": TARGET_BOUNDS,
    "building_cells": BUILDING_CELLS,
    "buildings_in_targets": BUILDINGS_IN_TARGETS,
    "building_features": BUILDING_FEATURES,
    "building_feature_stage": BUILDING_FEATURES,
    "building_features_stream": BUILDING_FEATURES,
    "pending_searches": PENDING_SEARCHES,
    "run_totals": RUN_TOTALS,
    "places_read": PLACES_READ,
    "category_coverage": CATEGORY_COVERAGE,
    "plus_code_parse": PLUS_CODE_PARSE,
    "listing_names": LISTING_NAMES,
    "listing_codes": LISTING_CODES,
    "listing_prices": LISTING_PRICES,
    "listings_dedup_name": LISTINGS_DEDUP_NAME,
    "listings_clean": LISTINGS_CLEAN,
    "listings_collect": LISTINGS_CLEAN,
    "listings_stream_clean": LISTINGS_CLEAN,
    "duplicate_listings_report": DUPLICATE_LISTINGS_REPORT,
    "scrape_activity_daily": SCRAPE_ACTIVITY_DAILY,
    "light_pixels": LIGHT_PIXELS,
    "light_features": LIGHT_FEATURES,
    "population_pixels": POPULATION_PIXELS,
    "population_in_zones": POPULATION_IN_ZONES,
    "population_by_cell": POPULATION_BY_CELL,
    "population_stage": POPULATION_BY_CELL,
    "population_preview": POPULATION_PREVIEW,
    "population_windows": POPULATION_WINDOWS,
}
