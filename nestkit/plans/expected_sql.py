"""What each query returns, stated as DuckDB SQL over the tables by name.

These statements are independent restatements used to test the Spark
queries (each constant is named for the query it describes). Rounding
half away from zero on the shortest decimal form is written as a cast
through text to an exact decimal.
"""

from __future__ import annotations


def _half_up(x: str) -> str:
    return f"round(CAST(CAST({x} AS VARCHAR) AS DECIMAL(38,20)), 2)::DOUBLE"


def _python_round(x: str) -> str:
    return f"CAST(printf('%.2f', {x}) AS DOUBLE)"


def _scaled(x: str) -> str:
    return f"(floor({x} * 100 + 0.5) / 100)"


def _density(pop: str = "population", area: str = "area") -> str:
    return f"(CASE WHEN {area} <> 0 THEN CAST({pop} AS DOUBLE) / {area} END)"


_NAMES = "SELECT iso, arg_max(name, ord) AS country_name FROM countries GROUP BY iso"
_UTC_DAY = "CAST(time AT TIME ZONE 'UTC' AS DATE)"
_DEDUP = """SELECT time, energy, network_id, reliability, space_id, uuid, zone_id, received_at
FROM (SELECT *, row_number() OVER (PARTITION BY uuid, time ORDER BY received_at) AS rn FROM readings)
WHERE rn = 1"""

CITY_DENSITY = f"""
SELECT ord, name, country, area, population, {_half_up(_density())} AS density FROM cities
"""

CITY_DENSITY_ROUNDING_MODES = f"""
SELECT ord, {_density()} AS density_raw, {_half_up(_density())} AS half_up,
       {_python_round(_density())} AS python, {_scaled(_density())} AS scaled
FROM cities
"""

CITIES_WITH_COUNTRY_NAME = f"""
WITH n AS ({_NAMES})
SELECT c.ord, c.name, c.country, n.country_name FROM cities c LEFT JOIN n ON c.country = n.iso
"""

CITIES_OF_KNOWN_COUNTRIES = """
SELECT ord, name, country, area, population FROM cities WHERE country IN (SELECT iso FROM countries)
"""

CITIES_POPULATION_ABOVE = "SELECT ord, name, country, area, population FROM cities WHERE population > 1000000"

CITIES_IN_COUNTRY_LIST = (
    "SELECT ord, name, country, area, population FROM cities WHERE country IN ('AA0', 'AB0', 'AC0')"
)

CITY_AREA_SQUARE_METERS = "SELECT ord, name, area * 1000000.0 AS area_m2 FROM cities"

COUNTRY_CODE_NORMALIZE = "SELECT ord, upper(iso) AS iso_upper, substring(lower(name), 1, 3) AS name_prefix FROM countries"

COUNTRY_MEAN_DENSITY = f"""
WITH n AS (SELECT iso, arg_max(name, ord) AS country_name FROM countries
           WHERE name IS NOT NULL AND iso IS NOT NULL GROUP BY iso),
d AS (SELECT n.country_name, {_density('c.population', 'c.area')} AS density
      FROM cities c JOIN n ON c.country = n.iso)
SELECT country_name, avg(density) AS avg_density, {_half_up('avg(density)')} AS mean_density
FROM d GROUP BY country_name
"""

SQL_DENSITY_VIEWS = f"""
WITH d AS (SELECT n.name AS country_name, {_density('c.population', 'c.area')} AS density
           FROM cities c JOIN countries n ON c.country = n.iso)
SELECT country_name, avg(density) AS avg_density, {_half_up('avg(density)')} AS mean_density
FROM d GROUP BY country_name
"""

COUNTRY_MEAN_DENSITY_PREROUNDED = f"""
WITH n AS ({_NAMES}),
d AS (SELECT n.country_name, {_half_up(_density('c.population', 'c.area'))} AS rd
      FROM cities c JOIN n ON c.country = n.iso)
-- Whole hundredths, so that exact ties round up.
, t AS (SELECT country_name, CAST(sum(CAST(rd AS DECIMAL(38,2))) * 100 AS HUGEINT) AS total, count(rd) AS n
        FROM d GROUP BY country_name)
SELECT country_name, CASE WHEN n > 0 THEN CAST((2 * total + n) // (2 * n) AS DOUBLE) / 100 END AS mean_density
FROM t
"""

SINGLE_COUNTRY_MEAN_DENSITY = f"""
WITH t AS (SELECT arg_min(name, ord) AS country_name FROM countries WHERE iso = 'AA0'),
c AS (SELECT arg_min(iso, ord) AS iso FROM countries WHERE name = (SELECT country_name FROM t)),
u AS (SELECT {_python_round(_density())} AS d FROM cities
      WHERE country = (SELECT iso FROM c) AND {_density()} IS NOT NULL)
SELECT (SELECT country_name FROM t) AS country_name, count(d) AS city_count,
       CASE WHEN count(d) > 0 THEN sum(d) END AS density_sum,
       CASE WHEN count(d) > 0 THEN {_python_round('sum(d) / count(d)')} END AS mean_density
FROM u
"""

_PAIRS = f"""SELECT n.name AS country_name, c.name AS capitol_name,
       {_density('n.population', 'n.area')} AS cd, {_density('c.population', 'c.area')} AS td
FROM countries n JOIN cities c ON c.name = n.capitol"""

CAPITAL_DENSITY_RATIO = f"""
WITH r AS (SELECT country_name, capitol_name, {_half_up('cd')} AS country_density,
                  {_half_up('td')} AS capitol_density FROM ({_PAIRS}))
SELECT country_name, capitol_name, country_density, capitol_density,
       CASE WHEN country_density <> 0 THEN {_half_up('capitol_density / country_density')} END AS density_ratio
FROM r
"""

CAPITAL_DENSITY_RATIO_FINAL = f"""
SELECT country_name, capitol_name, {_scaled('cd')} AS country_density, {_scaled('td')} AS capitol_density,
       CASE WHEN cd <> 0 THEN {_scaled('td / cd')} END AS density_ratio
FROM ({_PAIRS})
"""

CAPITAL_DENSITY_RATIO_RAW = f"""
SELECT country_name, capitol_name, CASE WHEN cd <> 0 THEN td / cd END AS density_ratio FROM ({_PAIRS})
"""

CAPITAL_MATCH_AUDIT = """
SELECT n.ord, n.name, n.capitol,
       (SELECT count(*) FROM cities c WHERE c.name = n.capitol) AS matching_cities,
       (SELECT count(*) FROM cities c WHERE c.name = n.capitol AND c.country = n.iso) AS own_country_matches
FROM countries n
"""

CITY_NAME_COLLISIONS = """
SELECT name, count(DISTINCT country) AS country_count, count(*) AS city_count
FROM cities WHERE country IS NOT NULL GROUP BY name HAVING count(DISTINCT country) >= 2
"""

TOP_DENSE_CITIES_PER_COUNTRY = f"""
WITH d AS (SELECT country, ord, name, {_density()} AS density FROM cities WHERE country IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY country ORDER BY density DESC, ord ASC) AS rank
      FROM d WHERE density IS NOT NULL)
SELECT country, CAST(rank AS INTEGER) AS rank, ord, name, density FROM r WHERE rank <= 3
"""

NESTED_CAPITAL_RATIO = f"""
WITH r AS (SELECT ord, name AS country_name, capitol.name AS capitol_name,
                  {_half_up(_density())} AS country_density,
                  {_half_up(_density('capitol.population', 'capitol.area'))} AS capitol_density
           FROM countries_full WHERE capitol IS NOT NULL)
SELECT ord, country_name, capitol_name, country_density, capitol_density,
       CASE WHEN country_density <> 0 THEN {_half_up('capitol_density / country_density')} END AS density_ratio
FROM r
"""

NESTED_CAPITAL_RATIO_RAW = f"""
WITH r AS (SELECT ord, name AS country_name, capitol.name AS capitol_name, {_density()} AS cd,
                  {_density('capitol.population', 'capitol.area')} AS td
           FROM countries_full WHERE capitol IS NOT NULL)
SELECT ord, country_name, capitol_name, CASE WHEN cd <> 0 THEN td / cd END AS density_ratio FROM r
"""

COUNTRY_CAPITAL_PROJECTION = """
SELECT ord, name AS country_name, capitol.name AS capitol_name, capitol.population AS capitol_population,
       CAST(coalesce(len(cities), 0) AS BIGINT) AS city_count
FROM countries_full
"""

COUNTRIES_FULL_FLATTEN = """
WITH e AS (SELECT ord, name AS country_name, cities, generate_subscripts(cities, 1) AS i FROM countries_full)
SELECT ord, CAST(i - 1 AS INTEGER) AS pos, country_name, cities[i].name AS name, cities[i].country AS country,
       cities[i].area AS area, cities[i].population AS population
FROM e WHERE cities[i] IS NOT NULL
"""

BOOKS_LISTING = "SELECT id, title, author, genre FROM books ORDER BY id"

BOOK_LOOKUP = """
WITH ids AS (SELECT DISTINCT id FROM book_changes WHERE id IS NOT NULL)
SELECT i.id, b.id IS NOT NULL AS found, b.title, b.author, b.genre
FROM ids i LEFT JOIN books b ON b.id = i.id
"""

BOOK_APPEND = """
WITH n AS (SELECT title, author, genre, row_number() OVER (ORDER BY seq) AS k FROM book_changes WHERE op = 'new')
SELECT id, title, author, genre FROM books
UNION ALL
SELECT (SELECT coalesce(max(id), 0) FROM books) + k, coalesce(title, ''), coalesce(author, ''), genre FROM n
"""

BOOK_UPSERT = """
WITH p AS (SELECT id, arg_max({'t': coalesce(title, ''), 'a': coalesce(author, ''), 'g': genre}, seq) AS r
           FROM book_changes WHERE op = 'put' AND id IS NOT NULL GROUP BY id)
SELECT id, title, author, genre FROM books WHERE id NOT IN (SELECT id FROM p)
UNION ALL
SELECT id, r.t, r.a, r.g FROM p
"""

BOOK_TITLE_EDIT = """
WITH e AS (SELECT id, arg_max(title, seq) AS t FROM book_changes
           WHERE op = 'edit' AND id IS NOT NULL AND title IS NOT NULL AND title <> '' GROUP BY id)
SELECT b.id, coalesce(e.t, b.title) AS title, b.author, b.genre FROM books b LEFT JOIN e ON e.id = b.id
"""

BOOK_DELETE = """
SELECT id, title, author, genre FROM books
WHERE id NOT IN (SELECT id FROM book_changes WHERE op = 'delete' AND id IS NOT NULL)
"""

FIELD_CATALOG_CURRENT = "SELECT id, arg_max(name, ord) AS name FROM field_catalog GROUP BY id"

BOARD_IDS_BY_NAME = """
WITH n AS (SELECT name FROM boards UNION SELECT 'No Such Board'),
f AS (SELECT name, arg_min(id, ord) AS id FROM boards GROUP BY name)
SELECT n.name, f.id FROM n LEFT JOIN f ON f.name = n.name
"""

TEXT_LINE_COUNT = """
SELECT CAST(coalesce(sum(len(string_split(text, chr(10)))), 0) AS BIGINT) AS lines
FROM documents WHERE text IS NOT NULL
"""

LINES_CONTAINING_COUNTS = """
WITH l AS (SELECT unnest(string_split(text, chr(10))) AS line FROM documents WHERE text IS NOT NULL)
SELECT 'a' AS needle, count(*) FILTER (WHERE contains(line, 'a')) AS lines FROM l
UNION ALL
SELECT 'b' AS needle, count(*) FILTER (WHERE contains(line, 'b')) AS lines FROM l
"""

LINES_CONTAINING_FILTER = """
WITH l AS (SELECT doc_id, string_split(text, chr(10)) AS ls FROM documents WHERE text IS NOT NULL),
p AS (SELECT doc_id, ls, generate_subscripts(ls, 1) AS i FROM l)
SELECT doc_id, CAST(i - 1 AS INTEGER) AS line_no, ls[i] AS value FROM p WHERE contains(ls[i], 'the ')
"""

READINGS_FOR_NETWORK = """
WITH top AS (SELECT network_id FROM readings GROUP BY network_id ORDER BY count(*) DESC, network_id LIMIT 1)
SELECT time, energy, network_id, reliability, space_id, uuid, zone_id, received_at
FROM readings WHERE network_id = (SELECT network_id FROM top)
"""

READINGS_DEDUP = _DEDUP

NETWORK_ENERGY_15MIN = f"""
SELECT network_id, time, sum(energy) AS energy_sum, count(*) AS readings FROM ({_DEDUP}) GROUP BY network_id, time
"""

READINGS_LATE_ARRIVALS = f"""
WITH d AS (SELECT network_id, {_UTC_DAY} AS day,
                  received_at > time + INTERVAL 75 MINUTE AS is_late FROM ({_DEDUP}))
SELECT network_id, day, count(*) AS readings, count(*) FILTER (WHERE is_late) AS late,
       (count(*) FILTER (WHERE is_late))::DOUBLE / count(*) AS late_share
FROM d GROUP BY network_id, day
"""

METER_GAPS = """
WITH s AS (SELECT DISTINCT uuid, time FROM readings),
n AS (SELECT uuid, time, lead(time) OVER (PARTITION BY uuid ORDER BY time) AS nxt FROM s)
SELECT uuid, time + INTERVAL 15 MINUTE AS gap_start, nxt - INTERVAL 15 MINUTE AS gap_end,
       CAST((epoch(nxt) - epoch(time)) // 900 - 1 AS BIGINT) AS missing
FROM n WHERE nxt IS NOT NULL AND epoch(nxt) - epoch(time) > 900
"""

METER_LATEST_READING = """
SELECT uuid, network_id, space_id, time, energy, received_at
FROM (SELECT *, row_number() OVER (PARTITION BY uuid ORDER BY time DESC, received_at ASC) AS rn FROM readings)
WHERE rn = 1
"""

ENERGY_SPIKE_FLAGS = f"""
WITH d AS ({_DEDUP}), m AS (SELECT uuid, median(energy) AS median FROM d GROUP BY uuid)
SELECT d.uuid, d.time, d.energy, m.median,
       CASE WHEN d.energy < 0 THEN 'negative' ELSE 'spike' END AS reason
FROM d JOIN m ON d.uuid = m.uuid
WHERE d.energy < 0 OR (m.median > 0 AND d.energy > 100 * m.median)
"""

ENERGY_DAILY_ROLLUP = f"""
WITH d AS (SELECT *, {_UTC_DAY} AS day FROM ({_DEDUP}))
SELECT 'space' AS level, network_id, space_id, day, sum(energy) AS energy_sum, count(*) AS readings
FROM d GROUP BY network_id, space_id, day
UNION ALL
SELECT 'network', network_id, NULL, day, sum(energy), count(*) FROM d GROUP BY network_id, day
UNION ALL
SELECT 'all', NULL, NULL, day, sum(energy), count(*) FROM d GROUP BY day
"""

NETWORK_PEAK_DEMAND = f"""
WITH d AS ({_DEDUP}), m AS (SELECT uuid, median(energy) AS median FROM d GROUP BY uuid),
s AS (SELECT network_id, {_UTC_DAY} AS day, time, round(sum(energy), 6) AS demand
      FROM d JOIN m USING (uuid)
      WHERE energy >= 0 AND NOT (median > 0 AND energy > 100 * median) GROUP BY ALL)
SELECT network_id, day, time AS peak_time, demand AS peak_energy FROM s
QUALIFY row_number() OVER (PARTITION BY network_id, day ORDER BY demand DESC, time) = 1
"""

NETWORK_ENERGY_HOURLY = """
WITH a AS (SELECT *, date_trunc('hour', time) AS s FROM readings),
f AS (SELECT * FROM a WHERE received_at <= s + INTERVAL 3 HOUR
      QUALIFY row_number() OVER (PARTITION BY uuid, time ORDER BY received_at) = 1)
SELECT network_id, s AS window_start, s + INTERVAL 1 HOUR AS window_end, sum(energy) AS energy_sum, count(*) AS readings
FROM f GROUP BY network_id, s
"""

_CITY = "{'name': t.name, 'country': t.country, 'area': t.area, 'population': t.population}"

COUNTRY_DOCUMENTS_BUILD = f"""
SELECT c.ord, c.name, c.iso, c.calling_code, c.area, c.population,
       min_by({_CITY}, t.ord) FILTER (t.name = c.capitol) AS capitol,
       coalesce(list({_CITY} ORDER BY t.ord) FILTER (t.ord IS NOT NULL), []) AS cities
FROM countries c LEFT JOIN cities t ON t.country = c.iso GROUP BY ALL
"""

CITY_CODE_REPAIR = """
WITH k AS (SELECT DISTINCT iso FROM countries), t AS (SELECT *, upper(trim(country, ' ')) AS clean FROM cities)
SELECT t.ord, t.name, t.country,
       CASE WHEN t.country IS NULL THEN 'missing' WHEN a.iso IS NOT NULL THEN 'exact'
            WHEN b.iso IS NOT NULL THEN 'repaired' ELSE 'unknown' END AS status,
       coalesce(a.iso, b.iso) AS iso
FROM t LEFT JOIN k a ON t.country = a.iso LEFT JOIN k b ON t.clean = b.iso
"""

BOOK_DELETE_ABSENT_IDS = """
SELECT DISTINCT id FROM book_changes WHERE op = 'delete' AND id IS NOT NULL AND id NOT IN (SELECT id FROM books)
"""

USER_RECORD_FUNCTION = "SELECT name, upper(country) AS country FROM cities"

CITY_COUNTRY_PAIRS = """
SELECT {'ord': t.ord, 'name': t.name, 'country': t.country, 'area': t.area, 'population': t.population} AS city,
       {'ord': c.ord, 'name': c.name, 'iso': c.iso, 'calling_code': c.calling_code, 'area': c.area,
        'population': c.population, 'capitol': c.capitol} AS country
FROM cities t JOIN countries c ON t.country = c.iso
"""

COUNTRY_ISO_CONFLICTS = """
SELECT iso, count(*) AS row_count, list(ord ORDER BY ord) AS ords, list(name ORDER BY ord) AS names
FROM countries GROUP BY iso HAVING count(*) > 1
"""

CITY_REQUIRED_FIELDS_FLAGS = """
WITH m AS (SELECT ord, list_filter([CASE WHEN name IS NULL THEN 'name' END, CASE WHEN country IS NULL THEN 'country' END,
             CASE WHEN area IS NULL THEN 'area' END, CASE WHEN population IS NULL THEN 'population' END],
             lambda x: x IS NOT NULL) AS missing FROM cities)
SELECT ord, missing, len(missing) = 0 AS valid FROM m
"""

COUNTRIES_WITH_CAPITAL = "SELECT ord, name, iso, capitol FROM countries_full WHERE capitol IS NOT NULL"

CONFORM_COUNTRIES_FULL = """
SELECT ord, name,
       CASE WHEN capitol IS NOT NULL THEN {'name': capitol.name, 'population': capitol.population} END AS capitol,
       list_transform(cities, lambda c: CASE WHEN c IS NOT NULL THEN {'name': c.name, 'population': c.population} END) AS cities
FROM countries_full
"""

CITIES_NESTED_BY_COUNTRY = """
SELECT country, list({'ord': ord, 'name': name, 'country': country, 'area': area, 'population': population} ORDER BY ord) AS cities
FROM cities GROUP BY country
"""

_JUDGED = f"""SELECT d.*, CASE WHEN energy < 0 THEN 'negative' WHEN median > 0 AND energy > 100 * median THEN 'spike' END AS reason
FROM ({_DEDUP}) d JOIN (SELECT uuid, median(energy) AS median FROM ({_DEDUP}) GROUP BY uuid) USING (uuid) WHERE energy IS NOT NULL"""

FLAGGED_READING_NEIGHBOURS = f"""
WITH j AS MATERIALIZED ({_JUDGED}), pairs AS (
  SELECT f.uuid, f.time, row_number() OVER (PARTITION BY f.uuid, f.time ORDER BY s.time DESC, s.uuid) AS n,
         s.uuid AS neighbour_uuid, s.time AS neighbour_time, s.energy AS neighbour_energy
  FROM j f JOIN j s ON s.space_id = f.space_id AND s.uuid <> f.uuid AND s.time <= f.time
  WHERE f.reason IS NOT NULL AND s.reason IS NULL)
SELECT j.uuid, j.time, energy, reason, neighbour_uuid, neighbour_time, neighbour_energy
FROM j LEFT JOIN pairs p ON p.uuid = j.uuid AND p.time = j.time AND n = 1 WHERE reason IS NOT NULL
"""

#: Looks at every 15-minute stamp of each network, so it needs readings at full quarters of an hour.
NETWORK_OUTAGES = """
WITH r AS (SELECT DISTINCT network_id, uuid, time FROM readings),
m AS (SELECT network_id, uuid, min(time) AS a, max(time) AS b FROM r GROUP BY ALL),
stamps AS (SELECT network_id, unnest(generate_series(min(a), max(b), INTERVAL 15 MINUTE)) AS time FROM m GROUP BY network_id),
known AS (SELECT s.network_id, s.time, count(*) AS n FROM stamps s JOIN m ON m.network_id = s.network_id AND s.time BETWEEN a AND b GROUP BY ALL),
seen AS (SELECT network_id, time, count(*) AS n FROM r GROUP BY ALL),
silent AS (SELECT k.network_id, k.time, k.n - coalesce(s.n, 0) AS silent FROM known k LEFT JOIN seen s USING (network_id, time)
           WHERE 2 * (k.n - coalesce(s.n, 0)) > k.n),
runs AS (SELECT *, time - INTERVAL 15 MINUTE * row_number() OVER (PARTITION BY network_id ORDER BY time) AS run FROM silent)
SELECT network_id, min(time), max(time) + INTERVAL 15 MINUTE, max(silent) FROM runs GROUP BY network_id, run
"""

#: ``meters`` is the exact number that the query estimates.
NETWORK_USAGE_PERIODS = f"""
WITH d AS (SELECT *, {_UTC_DAY} AS day FROM ({_DEDUP})),
p AS (SELECT 'month' AS period, date_trunc('month', day)::DATE AS first_day, * FROM d
      UNION ALL SELECT 'week', date_trunc('week', day)::DATE, * FROM d)
SELECT network_id, period, first_day, count(*) AS readings, sum(energy) AS energy_sum, count(DISTINCT uuid) AS meters
FROM p GROUP BY ALL
"""

CAPITAL_SPELLING_CANDIDATES = """
WITH u AS (SELECT ord, iso, capitol FROM countries WHERE capitol IS NOT NULL AND capitol NOT IN (SELECT name FROM cities)),
n AS (SELECT DISTINCT name FROM cities)
SELECT ord, capitol, name AS candidate, levenshtein(capitol, name)::INT AS distance,
       CASE WHEN name IS NOT NULL THEN EXISTS (SELECT 1 FROM cities c WHERE c.name = n.name AND c.country = iso) END AS own_country
FROM u LEFT JOIN n ON levenshtein(capitol, name) BETWEEN 1 AND 2
"""
