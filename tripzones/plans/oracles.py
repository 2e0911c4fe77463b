"""Reference SQL for DuckDB, stating what the jobs return over the raw tables.

The tables are registered as DuckDB views under their own names. The SQL
shares nothing with the Spark code: zone assignment here is a brute-force
test of every point against every edge whose latitude range covers it, with
no grid index, so it checks the indexed join independently.
"""

from __future__ import annotations

# Strict legacy time text: yyyy-MM-dd HH:mm:ss with two-digit fields.
_LEGACY_TS = (
    "CASE WHEN regexp_full_match({c}, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:[0-5]\\d') "
    "THEN try_strptime({c}, '%Y-%m-%d %H:%M:%S') END"
)


def legacy_ts(col: str) -> str:
    return _LEGACY_TS.format(c=col)


# Zone edges from the GeoJSON document, MultiPolygon features only.
ZONE_EDGES_CTE = """
feats AS (
  SELECT unnest(json_extract(body, '$.features[*]')) AS f,
         generate_subscripts(json_extract(body, '$.features[*]'), 1) - 1 AS feature_index
  FROM zone_geojson
),
mp AS (
  SELECT feature_index,
         TRY_CAST(TRY_CAST(json_extract_string(f, '$.properties.location_id') AS DOUBLE) AS BIGINT) AS location_id,
         CAST(json_extract(f, '$.geometry.coordinates') AS DOUBLE[][][][]) AS coords
  FROM feats WHERE json_extract_string(f, '$.geometry.type') = 'MultiPolygon'
),
polys AS (SELECT feature_index, location_id, unnest(coords) AS poly FROM mp),
rings AS (SELECT feature_index, location_id, unnest(poly) AS ring FROM polys),
ring_pos AS (SELECT feature_index, location_id, ring, unnest(range(1, len(ring) + 1)) AS k FROM rings),
edges AS (
  SELECT feature_index, location_id,
         ring[k][1] AS x1, ring[k][2] AS y1,
         ring[k % len(ring) + 1][1] AS x2, ring[k % len(ring) + 1][2] AS y2
  FROM ring_pos
)"""


def zone_of_points_cte(name: str, points_sql: str) -> str:
    """CTEs ending in ``name(x, y, zone)``: the zone of each distinct point of ``points_sql``.

    ``points_sql`` selects columns ``x, y``. Points on an edge of a feature are
    not inside it; the first containing feature in document order wins.
    """
    return f"""
{name}_pts AS (
  SELECT DISTINCT x, y FROM ({points_sql})
  WHERE x IS NOT NULL AND y IS NOT NULL AND NOT isnan(x) AND NOT isnan(y)
),
{name}_pairs AS (
  SELECT p.x, p.y, e.feature_index, e.location_id, e.x1, e.y1, e.x2, e.y2,
         (e.x2 - e.x1) * (p.y - e.y1) - (e.y2 - e.y1) * (p.x - e.x1) AS cr
  FROM {name}_pts p JOIN edges e
    ON p.y >= least(e.y1, e.y2) AND p.y <= greatest(e.y1, e.y2)
),
{name}_tests AS (
  SELECT x, y, feature_index, location_id,
         bool_or(cr = 0 AND x >= least(x1, x2) AND x <= greatest(x1, x2)) AS on_boundary,
         sum(CASE WHEN (y1 <= y AND y < y2 AND cr > 0) OR (y2 <= y AND y < y1 AND cr < 0)
             THEN 1 ELSE 0 END) AS crossings
  FROM {name}_pairs GROUP BY x, y, feature_index, location_id
),
{name} AS (
  SELECT x, y, arg_min(location_id, feature_index) AS zone
  FROM {name}_tests WHERE NOT on_boundary AND crossings % 2 = 1 GROUP BY x, y
)"""


_LEGACY_PICKUPS = f"""
legacy AS (
  SELECT {legacy_ts('Trip_Pickup_DateTime')} AS ts,
         coalesce(TRY_CAST(Passenger_Count AS INTEGER), 0) AS pc,
         Start_Lon AS x, Start_Lat AS y
  FROM yellow_legacy_trips
),
{zone_of_points_cte('pz', 'SELECT Start_Lon AS x, Start_Lat AS y FROM yellow_legacy_trips')},
legacy_events AS (
  SELECT coalesce(pz.zone, 264) AS zone_id, l.pc, l.ts
  FROM legacy l LEFT JOIN pz ON l.x = pz.x AND l.y = pz.y
  WHERE l.ts IS NOT NULL
)"""

# Pickup events of all services: (service, zone_id, pc, ts).
PICKUP_EVENTS_CTE = f"""
{ZONE_EDGES_CTE},
{_LEGACY_PICKUPS},
events AS (
  SELECT 'green' AS service, PULocationID AS zone_id,
         TRY_CAST(trunc(passenger_count) AS INTEGER) AS pc, lpep_pickup_datetime AS ts
  FROM green_trips
  WHERE TRY_CAST(trunc(passenger_count) AS INTEGER) IS NOT NULL AND lpep_pickup_datetime IS NOT NULL
  UNION ALL
  SELECT 'yellow', PULocationID,
         CASE WHEN passenger_count IS NULL THEN 0 ELSE TRY_CAST(trunc(passenger_count) AS INTEGER) END,
         tpep_pickup_datetime
  FROM yellow_trips WHERE tpep_pickup_datetime IS NOT NULL
  UNION ALL
  SELECT 'yellow', zone_id, pc, ts FROM legacy_events
  UNION ALL
  SELECT 'fhv', TRY_CAST(trunc(PUlocationID) AS BIGINT), 1, pickup_datetime
  FROM fhv_trips WHERE PUlocationID IS NOT NULL AND pickup_datetime IS NOT NULL
)"""


def _heat_map(bucket_expr: str) -> str:
    return f"""WITH {PICKUP_EVENTS_CTE}
SELECT zone_id, {bucket_expr} AS pickup_ts, CAST(sum(pc) AS BIGINT) AS passenger_count
FROM events GROUP BY ALL"""


HEAT_MAP_DAILY = _heat_map("date_trunc('day', ts)")
HEAT_MAP_HOURLY = _heat_map("date_trunc('hour', ts)")
HEAT_MAP_HALF_DAY = _heat_map(
    "date_trunc('day', ts) + CASE WHEN hour(ts) >= 12 THEN INTERVAL 12 HOUR ELSE INTERVAL 0 HOUR END"
)
HEAT_MAP_BY_SERVICE = f"""WITH {PICKUP_EVENTS_CTE}
SELECT service, zone_id, date_trunc('day', ts) AS pickup_ts, CAST(sum(pc) AS BIGINT) AS passenger_count
FROM events GROUP BY ALL"""
HEAT_MAP_PREVIEW = f"""WITH {PICKUP_EVENTS_CTE}
SELECT zone_id, date_trunc('day', ts) AS pickup_ts, CAST(sum(pc) AS BIGINT) AS passenger_count
FROM events GROUP BY ALL ORDER BY zone_id, pickup_ts LIMIT 100"""
COMBINED_PICKUPS = f"""WITH {PICKUP_EVENTS_CTE}
SELECT zone_id, pc AS passenger_count, ts AS pickup_ts, service FROM events"""


# Trip ends of all services with legacy zones from the shapes.
TRIP_ENDS_CTE = f"""
{ZONE_EDGES_CTE},
{zone_of_points_cte('pz', 'SELECT Start_Lon AS x, Start_Lat AS y FROM yellow_legacy_trips')},
{zone_of_points_cte('dz', 'SELECT coalesce(End_Lon, 0.0) AS x, coalesce(End_Lat, 0.0) AS y FROM yellow_legacy_trips')},
legacy_zoned AS (
  SELECT l.*, coalesce(pz.zone, 264) AS pu_zone, coalesce(dz.zone, 265) AS do_zone
  FROM yellow_legacy_trips l
  LEFT JOIN pz ON l.Start_Lon = pz.x AND l.Start_Lat = pz.y
  LEFT JOIN dz ON coalesce(l.End_Lon, 0.0) = dz.x AND coalesce(l.End_Lat, 0.0) = dz.y
),
ends AS (
  SELECT 'yellow' AS service, PULocationID AS pu, DOLocationID AS do_, tpep_pickup_datetime AS ts FROM yellow_trips
  UNION ALL
  SELECT 'yellow', pu_zone, do_zone, {legacy_ts('Trip_Pickup_DateTime')} FROM legacy_zoned
  UNION ALL
  SELECT 'green', PULocationID, DOLocationID, lpep_pickup_datetime FROM green_trips
  UNION ALL
  SELECT 'fhv', TRY_CAST(trunc(PUlocationID) AS BIGINT), TRY_CAST(trunc(DOlocationID) AS BIGINT), pickup_datetime
  FROM fhv_trips
),
unpivoted AS (
  SELECT 'pickup' AS direction, pu AS zone_id, ts FROM ends WHERE pu IS NOT NULL
  UNION ALL
  SELECT 'dropoff', do_, ts FROM ends WHERE do_ IS NOT NULL
)"""

# All trips in one shape: the raw text of a legacy time that doesn't parse becomes null.
UNIFORM_TRIPS_CTE = f"""
{TRIP_ENDS_CTE},
uniform AS (
  SELECT 'yellow' AS service, source_month, tpep_pickup_datetime AS pickup_ts, tpep_dropoff_datetime AS dropoff_ts,
    PULocationID AS pu_zone, DOLocationID AS do_zone,
    CASE WHEN passenger_count IS NULL THEN 0 ELSE TRY_CAST(trunc(passenger_count) AS INTEGER) END AS passenger_count,
    trip_distance, total_amount
  FROM yellow_trips
  UNION ALL
  SELECT 'yellow', source_month, {legacy_ts('Trip_Pickup_DateTime')}, {legacy_ts('Trip_Dropoff_DateTime')}, pu_zone, do_zone,
    CASE WHEN Passenger_Count IS NULL THEN 0 ELSE TRY_CAST(Passenger_Count AS INTEGER) END, Trip_Distance, Total_Amt
  FROM legacy_zoned
  UNION ALL
  SELECT 'green', source_month, lpep_pickup_datetime, lpep_dropoff_datetime, PULocationID, DOLocationID,
    TRY_CAST(trunc(passenger_count) AS INTEGER), trip_distance, total_amount
  FROM green_trips
  UNION ALL
  SELECT 'fhv', source_month, pickup_datetime, dropOff_datetime, TRY_CAST(trunc(PUlocationID) AS BIGINT),
    TRY_CAST(trunc(DOlocationID) AS BIGINT), NULL, NULL, NULL
  FROM fhv_trips
)"""

TRIP_ARCHIVE = f"WITH {UNIFORM_TRIPS_CTE} SELECT * FROM uniform"

# At every start, and at every midnight during a trip, all trips under way are counted anew.
TRIPS_IN_PROGRESS = f"""WITH {UNIFORM_TRIPS_CTE},
timed AS (
  SELECT service, pickup_ts AS s, dropoff_ts AS e FROM uniform
  WHERE dropoff_ts > pickup_ts AND dropoff_ts <= pickup_ts + INTERVAL 24 HOUR
),
instants AS (
  SELECT service, s AS moment FROM timed UNION SELECT service, date_trunc('day', e) FROM timed WHERE date_trunc('day', e) BETWEEN s AND e
),
counts AS (
  SELECT i.service, i.moment, count(*) AS n FROM instants i JOIN timed t ON i.service = t.service AND t.s <= i.moment AND i.moment < t.e GROUP BY ALL
)
SELECT service, CAST(moment AS DATE) AS day, max(n) AS peak, min_by(moment, (-n, moment)) AS peak_ts FROM counts GROUP BY ALL"""

# Each different row of a table is a trip.
DISTINCT_TRIPS_CTE = f"""
{ZONE_EDGES_CTE},
y AS (SELECT DISTINCT * FROM yellow_trips),
l AS (SELECT DISTINCT * FROM yellow_legacy_trips),
g AS (SELECT DISTINCT * FROM green_trips),
f AS (SELECT DISTINCT * FROM fhv_trips),
{zone_of_points_cte('pz', 'SELECT Start_Lon AS x, Start_Lat AS y FROM l')},
{zone_of_points_cte('dz', 'SELECT coalesce(End_Lon, 0.0) AS x, coalesce(End_Lat, 0.0) AS y FROM l')},
trips AS (
  SELECT row_number() OVER () AS id, * FROM (
    SELECT 'yellow' AS service, PULocationID AS pu, DOLocationID AS do_, tpep_pickup_datetime AS ts FROM y
    UNION ALL
    SELECT 'yellow', coalesce(pz.zone, 264), coalesce(dz.zone, 265), {legacy_ts('Trip_Pickup_DateTime')}
    FROM l LEFT JOIN pz ON Start_Lon = pz.x AND Start_Lat = pz.y LEFT JOIN dz ON coalesce(End_Lon, 0.0) = dz.x AND coalesce(End_Lat, 0.0) = dz.y
    UNION ALL
    SELECT 'green', PULocationID, DOLocationID, lpep_pickup_datetime FROM g
    UNION ALL
    SELECT 'fhv', TRY_CAST(trunc(PUlocationID) AS BIGINT), TRY_CAST(trunc(DOlocationID) AS BIGINT), pickup_datetime FROM f
  )
)"""

# All pairs of trips between the same zones are compared.
SHAREABLE_TRIPS = f"""WITH {DISTINCT_TRIPS_CTE},
shared AS (
  SELECT DISTINCT a.id FROM trips a JOIN trips b ON a.service = b.service AND a.pu = b.pu AND a.do_ = b.do_ AND a.id <> b.id
    AND b.ts BETWEEN a.ts - INTERVAL 300 SECOND AND a.ts + INTERVAL 300 SECOND
  WHERE a.pu NOT IN (264, 265) AND a.do_ NOT IN (264, 265)
)
SELECT service, strftime(ts, '%Y-%m') AS pickup_month, count(*) AS trips, count(shared.id) AS shareable, count(shared.id) / count(*) AS share
FROM trips LEFT JOIN shared USING (id) WHERE ts IS NOT NULL GROUP BY ALL"""


def _published(unit: str, trips: str) -> str:
    """Trips of ``trips`` that share service, zones and ``unit`` with at least four others, and those that don't."""
    key = f"service, pu, do_, date_trunc('{unit}', ts)"
    return f"""
{unit}_groups AS (SELECT *, count(*) OVER (PARTITION BY {key}) AS n FROM {trips}),
{unit}_rest AS (SELECT * EXCLUDE (n) FROM {unit}_groups WHERE n < 5)"""


_UNITS = ["hour", "day", "month", "year"]
_FLOWS = " UNION ALL ".join(
    f"SELECT service, pu AS pu_zone, do_ AS do_zone, '{u}' AS unit, CAST(date_trunc('{u}', ts) AS TIMESTAMP) AS pickup_ts, count(*) AS trips "
    f"FROM {u}_groups WHERE n >= 5 GROUP BY ALL"
    for u in _UNITS
)
ANONYMOUS_FLOWS = f"""WITH {DISTINCT_TRIPS_CTE},
whole AS (SELECT * FROM trips WHERE pu IS NOT NULL AND do_ IS NOT NULL AND ts IS NOT NULL),
{",".join(_published(u, t) for u, t in zip(_UNITS, ["whole", "hour_rest", "day_rest", "month_rest"]))}
{_FLOWS}"""

TRAVEL_TIMES = f"""WITH {UNIFORM_TRIPS_CTE},
rides AS (
  SELECT pu_zone, do_zone, hour(pickup_ts) AS hour, epoch(dropoff_ts) - epoch(pickup_ts) AS seconds FROM uniform
  WHERE dropoff_ts > pickup_ts AND dropoff_ts <= pickup_ts + INTERVAL 24 HOUR AND pu_zone NOT IN (264, 265) AND do_zone NOT IN (264, 265)
),
pairs AS (SELECT pu_zone, do_zone, median(seconds) AS overall, unnest(range(24)) AS hour FROM rides GROUP BY pu_zone, do_zone),
hourly AS (SELECT pu_zone, do_zone, hour, count(*) AS n, median(seconds) AS own FROM rides GROUP BY ALL)
SELECT pu_zone, do_zone, CAST(hour AS INTEGER) AS hour, coalesce(n, 0) AS rides, CASE WHEN n >= 10 THEN own ELSE overall END AS median_seconds
FROM pairs LEFT JOIN hourly USING (pu_zone, do_zone, hour)"""

# Every zone has a row for every day of the calendar before the usual numbers are looked up.
UNUSUAL_DEMAND = f"""WITH {PICKUP_EVENTS_CTE},
counts AS (SELECT zone_id, CAST(ts AS DATE) AS day, count(*) AS n FROM events GROUP BY ALL),
calendar AS (SELECT CAST(unnest(range(DATE '2009-01-01', DATE '2024-07-01', INTERVAL 1 DAY)) AS DATE) AS day),
dense AS (
  SELECT z.zone_id, c.day, coalesce(n, 0) AS n
  FROM (SELECT DISTINCT zone_id FROM counts) z CROSS JOIN calendar c LEFT JOIN counts k ON k.zone_id = z.zone_id AND k.day = c.day
),
looked_up AS (
  SELECT zone_id, day, n, list_sort([lag(n, 7 * 1) OVER w, lag(n, 7 * 2) OVER w, lag(n, 7 * 3) OVER w, lag(n, 7 * 4) OVER w,
    lag(n, 7 * 5) OVER w, lag(n, 7 * 6) OVER w, lag(n, 7 * 7) OVER w, lag(n, 7 * 8) OVER w]) AS weeks
  FROM dense WINDOW w AS (PARTITION BY zone_id ORDER BY day)
)
SELECT zone_id, day, n AS pickups, (weeks[4] + weeks[5]) / 2 AS usual, n - (weeks[4] + weeks[5]) / 2 AS difference
FROM looked_up WHERE day >= DATE '2009-02-26' AND (n > 0 OR weeks[5] > 0)"""

YELLOW_CLEAN_SELECT = """
  coalesce(Airport_fee, 0.0) AS Airport_fee,
  coalesce(congestion_surcharge, 0.0) AS congestion_surcharge,
  DOLocationID, extra, fare_amount,
  coalesce(improvement_surcharge, 0.0) AS improvement_surcharge,
  mta_tax,
  CASE WHEN passenger_count IS NULL THEN 0 ELSE TRY_CAST(trunc(passenger_count) AS INTEGER) END AS passenger_count,
  payment_type, PULocationID,
  CASE WHEN RatecodeID IS NULL THEN 0 ELSE TRY_CAST(trunc(RatecodeID) AS BIGINT) END AS RatecodeID,
  store_and_fwd_flag, tip_amount, tolls_amount, total_amount,
  tpep_dropoff_datetime, tpep_pickup_datetime, trip_distance, VendorID"""

YELLOW_TRIPS_CLEAN = f"SELECT {YELLOW_CLEAN_SELECT} FROM yellow_trips"

LEGACY_CLEAN_SELECT = f"""
  CASE WHEN vendor_name IS NULL THEN 0 ELSE TRY_CAST(vendor_name AS BIGINT) END AS vendor_id,
  {legacy_ts('Trip_Pickup_DateTime')} AS pickup_datetime,
  {legacy_ts('Trip_Dropoff_DateTime')} AS dropoff_datetime,
  coalesce(TRY_CAST(Passenger_Count AS INTEGER), 0) AS passenger_count,
  Trip_Distance AS trip_distance,
  Start_Lon AS pickup_longitude, Start_Lat AS pickup_latitude,
  CASE WHEN Rate_Code IS NULL THEN 0 ELSE TRY_CAST(trunc(Rate_Code) AS BIGINT) END AS rate_code,
  CAST(store_and_forward AS VARCHAR) AS store_and_fwd_flag,
  coalesce(End_Lon, 0.0) AS dropoff_longitude, coalesce(End_Lat, 0.0) AS dropoff_latitude,
  CAST(CASE WHEN Payment_Type IS NULL OR Payment_Type = 'N' THEN 5 END AS BIGINT) AS payment_type,
  Fare_Amt AS fare_amount, surcharge, mta_tax, Tip_Amt AS tip_amount, Tolls_Amt AS tolls_amount,
  Total_Amt AS total_amount"""

YELLOW_LEGACY_CLEAN = f"SELECT {LEGACY_CLEAN_SELECT} FROM yellow_legacy_trips"

GREEN_CLEAN_SELECT = """
  VendorID, lpep_pickup_datetime, lpep_dropoff_datetime, store_and_fwd_flag,
  TRY_CAST(trunc(RatecodeID) AS BIGINT) AS RatecodeID, PULocationID, DOLocationID,
  TRY_CAST(trunc(passenger_count) AS INTEGER) AS passenger_count,
  trip_distance, fare_amount, extra, mta_tax, tip_amount, tolls_amount, ehail_fee,
  improvement_surcharge, total_amount,
  TRY_CAST(trunc(payment_type) AS BIGINT) AS payment_type,
  TRY_CAST(trunc(trip_type) AS BIGINT) AS trip_type, congestion_surcharge"""

GREEN_TRIPS_CLEAN = f"SELECT {GREEN_CLEAN_SELECT} FROM green_trips"

FHV_CLEAN_SELECT = """
  dispatching_base_num, pickup_datetime, dropOff_datetime,
  TRY_CAST(trunc(PUlocationID) AS BIGINT) AS PUlocationID,
  TRY_CAST(trunc(DOlocationID) AS BIGINT) AS DOlocationID,
  TRY_CAST(trunc(SR_Flag) AS INTEGER) AS SR_Flag, Affiliated_base_number"""

FHV_TRIPS_CLEAN = f"SELECT {FHV_CLEAN_SELECT} FROM fhv_trips"
TRIPS_BEFORE = f"SELECT {FHV_CLEAN_SELECT} FROM fhv_trips WHERE pickup_datetime < TIMESTAMP '2015-01-02 00:00:00'"

CONFORM_QUARANTINE = f"""SELECT {GREEN_CLEAN_SELECT}, source_month,
  CASE
    WHEN lpep_pickup_datetime IS NULL THEN 'null lpep_pickup_datetime'
    WHEN lpep_dropoff_datetime IS NULL THEN 'null lpep_dropoff_datetime'
    WHEN PULocationID IS NULL THEN 'null PULocationID'
    WHEN DOLocationID IS NULL THEN 'null DOLocationID'
    WHEN trip_distance IS NULL THEN 'null trip_distance'
    WHEN fare_amount IS NULL THEN 'null fare_amount'
    WHEN extra IS NULL THEN 'null extra'
    WHEN mta_tax IS NULL THEN 'null mta_tax'
    WHEN tip_amount IS NULL THEN 'null tip_amount'
    WHEN tolls_amount IS NULL THEN 'null tolls_amount'
    WHEN total_amount IS NULL THEN 'null total_amount'
  END AS reason
FROM green_trips"""

CAST_OR_ZERO = """SELECT
  CASE WHEN vendor_name IS NULL THEN 0 ELSE TRY_CAST(vendor_name AS INTEGER) END AS vendor_id,
  coalesce(TRY_CAST(Passenger_Count AS INTEGER), 0) AS passenger_count,
  CASE WHEN Rate_Code IS NULL THEN 0 ELSE TRY_CAST(trunc(Rate_Code) AS BIGINT) END AS rate_code,
  coalesce(End_Lon, 0.0) AS dropoff_longitude, coalesce(End_Lat, 0.0) AS dropoff_latitude,
  source_month
FROM yellow_legacy_trips"""

CAST_NULLABLE = """SELECT
  TRY_CAST(trunc(RatecodeID) AS BIGINT) AS RatecodeID,
  TRY_CAST(trunc(payment_type) AS BIGINT) AS payment_type,
  TRY_CAST(trunc(trip_type) AS BIGINT) AS trip_type,
  TRY_CAST(trunc(passenger_count) AS INTEGER) AS passenger_count,
  source_month
FROM green_trips"""

PAYMENT_RECODE = """SELECT Payment_Type,
  CAST(CASE WHEN Payment_Type IS NULL OR Payment_Type = 'N' THEN 5 END AS BIGINT) AS payment_code
FROM yellow_legacy_trips"""

ENSURE_COLUMN = "SELECT *, CAST(0.0 AS DOUBLE) AS ehail_fee FROM yellow_trips"
DEDUP_TRIPS = "SELECT DISTINCT * FROM yellow_trips"
MONTHLY_SCAN = "SELECT * FROM yellow_trips"

SAMPLE_TRIPS = """SELECT * FROM yellow_trips
WHERE CAST(('0x' || substr(md5('42:' || concat_ws('|',
    coalesce(CAST(VendorID AS VARCHAR), ''),
    coalesce(strftime(tpep_pickup_datetime, '%Y-%m-%d %H:%M:%S'), ''),
    coalesce(CAST(PULocationID AS VARCHAR), ''),
    coalesce(CAST(DOLocationID AS VARCHAR), ''))), 1, 8)) AS UBIGINT) < 0.01 * 4294967296"""

GREEN_PICKUPS = """SELECT PULocationID AS zone_id, TRY_CAST(trunc(passenger_count) AS INTEGER) AS passenger_count,
  lpep_pickup_datetime AS pickup_ts
FROM green_trips
WHERE TRY_CAST(trunc(passenger_count) AS INTEGER) IS NOT NULL AND lpep_pickup_datetime IS NOT NULL"""

FHV_PICKUPS = """SELECT TRY_CAST(trunc(PUlocationID) AS BIGINT) AS zone_id, 1 AS passenger_count,
  pickup_datetime AS pickup_ts
FROM fhv_trips WHERE PUlocationID IS NOT NULL AND pickup_datetime IS NOT NULL"""

YELLOW_PICKUPS = f"""WITH {PICKUP_EVENTS_CTE}
SELECT zone_id, pc AS passenger_count, ts AS pickup_ts FROM events WHERE service = 'yellow'"""

BUCKET_PICKUPS = f"""WITH {PICKUP_EVENTS_CTE}
SELECT zone_id, pc AS passenger_count, date_trunc('day', ts) AS pickup_ts, service FROM events"""

ASSIGN_PICKUP_ZONE = f"""WITH {ZONE_EDGES_CTE},
{zone_of_points_cte('pz', 'SELECT Start_Lon AS x, Start_Lat AS y FROM yellow_legacy_trips')}
SELECT l.Start_Lon, l.Start_Lat, coalesce(pz.zone, 264) AS PULocationID
FROM yellow_legacy_trips l LEFT JOIN pz ON l.Start_Lon = pz.x AND l.Start_Lat = pz.y"""

ASSIGN_DROPOFF_ZONE = f"""WITH {ZONE_EDGES_CTE},
{zone_of_points_cte('dz', 'SELECT coalesce(End_Lon, 0.0) AS x, coalesce(End_Lat, 0.0) AS y FROM yellow_legacy_trips')}
SELECT coalesce(l.End_Lon, 0.0) AS dropoff_longitude, coalesce(l.End_Lat, 0.0) AS dropoff_latitude,
  coalesce(dz.zone, 265) AS DOLocationID
FROM yellow_legacy_trips l
LEFT JOIN dz ON coalesce(l.End_Lon, 0.0) = dz.x AND coalesce(l.End_Lat, 0.0) = dz.y"""

LEGACY_ZONE_COVERAGE = f"""WITH {ZONE_EDGES_CTE},
{zone_of_points_cte('pz', 'SELECT Start_Lon AS x, Start_Lat AS y FROM yellow_legacy_trips')},
z AS (
  SELECT coalesce(pz.zone, 264) AS zone_id
  FROM yellow_legacy_trips l LEFT JOIN pz ON l.Start_Lon = pz.x AND l.Start_Lat = pz.y
)
SELECT zone_id, count(*) AS trips, count(*) / (SELECT count(*) FROM z) AS share FROM z GROUP BY zone_id"""

UPGRADE_LEGACY_SELECT = f"""
  0.0 AS Airport_fee, surcharge AS congestion_surcharge, do_zone AS DOLocationID, 0.0 AS extra,
  Fare_Amt AS fare_amount, 0.0 AS improvement_surcharge, mta_tax,
  coalesce(TRY_CAST(Passenger_Count AS INTEGER), 0) AS passenger_count,
  CAST(CASE WHEN Payment_Type IS NULL OR Payment_Type = 'N' THEN 5 END AS BIGINT) AS payment_type,
  pu_zone AS PULocationID,
  CASE WHEN Rate_Code IS NULL THEN 0 ELSE TRY_CAST(trunc(Rate_Code) AS BIGINT) END AS RatecodeID,
  CAST(store_and_forward AS VARCHAR) AS store_and_fwd_flag,
  Tip_Amt AS tip_amount, Tolls_Amt AS tolls_amount, Total_Amt AS total_amount,
  {legacy_ts('Trip_Dropoff_DateTime')} AS tpep_dropoff_datetime,
  {legacy_ts('Trip_Pickup_DateTime')} AS tpep_pickup_datetime,
  Trip_Distance AS trip_distance,
  CASE WHEN vendor_name IS NULL THEN 0 ELSE TRY_CAST(vendor_name AS BIGINT) END AS VendorID"""

UPGRADE_LEGACY = f"""WITH {TRIP_ENDS_CTE}
SELECT {UPGRADE_LEGACY_SELECT} FROM legacy_zoned"""

YELLOW_ALL_YEARS = f"""WITH {TRIP_ENDS_CTE}
SELECT {YELLOW_CLEAN_SELECT} FROM yellow_trips
UNION ALL
SELECT {UPGRADE_LEGACY_SELECT} FROM legacy_zoned"""

ZONE_TRIP_COUNTS = f"""WITH {TRIP_ENDS_CTE}
SELECT zone_id, count(*) FILTER (WHERE direction = 'pickup') AS pickups,
  count(*) FILTER (WHERE direction = 'dropoff') AS dropoffs
FROM unpivoted GROUP BY zone_id"""

ZONE_POPULARITY = f"""WITH {TRIP_ENDS_CTE},
counts AS (SELECT direction, zone_id, count(*) AS trips FROM unpivoted GROUP BY ALL)
SELECT direction, zone_id, trips, CAST(rank() OVER (PARTITION BY direction ORDER BY trips DESC) AS INTEGER) AS rank
FROM counts"""

ZONE_POPULARITY_TOP_K = f"""SELECT * FROM ({ZONE_POPULARITY}) WHERE rank <= 10"""

ZONE_POPULARITY_BY_YEAR = f"""WITH {TRIP_ENDS_CTE},
counts AS (
  SELECT CAST(year(ts) AS INTEGER) AS year, direction, zone_id, count(*) AS trips
  FROM unpivoted WHERE ts IS NOT NULL GROUP BY ALL
)
SELECT year, direction, zone_id, trips,
  CAST(rank() OVER (PARTITION BY year, direction ORDER BY trips DESC) AS INTEGER) AS rank
FROM counts"""

OD_MATRIX = f"""WITH {TRIP_ENDS_CTE}
SELECT pu AS pu_zone, do_ AS do_zone, count(*) AS trips FROM ends
WHERE pu IS NOT NULL AND do_ IS NOT NULL GROUP BY ALL"""

BOROUGH_FLOWS = f"""WITH {TRIP_ENDS_CTE}
SELECT p.Borough AS pu_borough, d.Borough AS do_borough, count(*) AS trips
FROM ends e
LEFT JOIN zone_lookup p ON e.pu = p.LocationID
LEFT JOIN zone_lookup d ON e.do_ = d.LocationID
WHERE e.pu IS NOT NULL AND e.do_ IS NOT NULL
GROUP BY ALL"""

SERVICE_SHARE_BY_ZONE = f"""WITH {TRIP_ENDS_CTE},
c AS (
  SELECT pu AS zone_id,
    count(*) FILTER (WHERE service = 'yellow') AS yellow,
    count(*) FILTER (WHERE service = 'green') AS green,
    count(*) FILTER (WHERE service = 'fhv') AS fhv
  FROM ends WHERE pu IS NOT NULL GROUP BY pu
)
SELECT zone_id, yellow, green, fhv, yellow / (yellow + green + fhv) AS yellow_share FROM c"""

WITH_ZONE_NAMES = f"""WITH {PICKUP_EVENTS_CTE},
heat AS (
  SELECT zone_id, date_trunc('day', ts) AS pickup_ts, CAST(sum(pc) AS BIGINT) AS passenger_count
  FROM events GROUP BY ALL
)
SELECT h.zone_id, h.pickup_ts, h.passenger_count, z.Borough AS borough, z.Zone AS zone, z.service_zone
FROM heat h LEFT JOIN zone_lookup z ON h.zone_id = z.LocationID"""

BOROUGH_DAILY_PASSENGERS = f"""SELECT borough, pickup_ts, CAST(sum(passenger_count) AS BIGINT) AS passenger_count,
  count(DISTINCT zone_id) AS zones
FROM ({WITH_ZONE_NAMES}) GROUP BY ALL"""

ZONE_HOUR_OF_WEEK_PROFILE = f"""WITH {PICKUP_EVENTS_CTE}
SELECT zone_id, CAST(isodow(ts) AS INTEGER) AS weekday, CAST(hour(ts) AS INTEGER) AS hour,
  count(*) AS pickups, CAST(sum(pc) AS BIGINT) AS passengers
FROM events GROUP BY ALL"""

MONTHLY_TRIP_VOLUME = f"""WITH v AS (
  SELECT 'yellow' AS service, strftime(tpep_pickup_datetime, '%Y-%m') AS m,
    TRY_CAST(trunc(passenger_count) AS INTEGER) AS p FROM yellow_trips
  UNION ALL
  SELECT 'yellow', strftime({legacy_ts('Trip_Pickup_DateTime')}, '%Y-%m'), TRY_CAST(Passenger_Count AS INTEGER)
  FROM yellow_legacy_trips
  UNION ALL
  SELECT 'green', strftime(lpep_pickup_datetime, '%Y-%m'), TRY_CAST(trunc(passenger_count) AS INTEGER) FROM green_trips
  UNION ALL
  SELECT 'fhv', strftime(pickup_datetime, '%Y-%m'), NULL FROM fhv_trips
)
SELECT service, m AS pickup_month, count(*) AS trips, CAST(sum(p) AS BIGINT) AS passengers FROM v GROUP BY ALL"""

REVENUE_BY_ZONE_MONTH = """SELECT service, zone_id, source_month, count(*) AS trips,
  sum(fare_amount) AS fare_amount, sum(tip_amount) AS tip_amount, sum(total_amount) AS total_amount
FROM (
  SELECT 'yellow' AS service, PULocationID AS zone_id, source_month, fare_amount, tip_amount, total_amount FROM yellow_trips
  UNION ALL
  SELECT 'green', PULocationID, source_month, fare_amount, tip_amount, total_amount FROM green_trips
) GROUP BY ALL"""

FARE_PER_MILE_BY_MONTH = """SELECT service, m AS pickup_month, count(*) AS trips, sum(fare_amount) AS fare,
  sum(trip_distance) AS miles, sum(fare_amount) / sum(trip_distance) AS fare_per_mile
FROM (
  SELECT 'yellow' AS service, strftime(tpep_pickup_datetime, '%Y-%m') AS m, fare_amount, trip_distance FROM yellow_trips
  UNION ALL
  SELECT 'green', strftime(lpep_pickup_datetime, '%Y-%m'), fare_amount, trip_distance FROM green_trips
)
WHERE fare_amount > 0 AND trip_distance > 0 AND trip_distance <= 100 AND m IS NOT NULL
GROUP BY ALL"""

TRIP_DURATION_STATS = """WITH d AS (
  SELECT PULocationID AS zone_id,
    epoch_us(tpep_dropoff_datetime) / 1e6 - epoch_us(tpep_pickup_datetime) / 1e6 AS s
  FROM yellow_trips
), v AS (SELECT zone_id, s, s IS NOT NULL AND s > 0 AND s <= 86400 AS ok FROM d)
SELECT zone_id, count(*) AS trips, count(*) FILTER (WHERE ok) AS valid,
  avg(s) FILTER (WHERE ok) AS mean_seconds, CAST(max(s) FILTER (WHERE ok) AS BIGINT) AS max_seconds
FROM v GROUP BY zone_id"""

BASE_ACTIVITY = """SELECT upper(trim(dispatching_base_num)) AS base, source_month, count(*) AS trips,
  count(*) FILTER (WHERE SR_Flag = 1) AS shared,
  count(DISTINCT TRY_CAST(trunc(PUlocationID) AS BIGINT)) AS zones,
  count(*) FILTER (WHERE PUlocationID IS NULL) AS null_zone
FROM fhv_trips GROUP BY ALL"""

SHARED_RIDE_SHARE = """SELECT strftime(pickup_datetime, '%Y-%m') AS pickup_month, count(*) AS trips,
  count(*) FILTER (WHERE SR_Flag = 1) AS shared,
  count(*) FILTER (WHERE SR_Flag = 1) / count(*) AS share
FROM fhv_trips GROUP BY ALL"""

TIP_SHARE_BY_ZONE = """SELECT PULocationID AS zone_id, count(*) AS trips, sum(fare_amount) AS fare,
  sum(tip_amount) AS tips, sum(tip_amount) / sum(fare_amount) AS tip_share
FROM yellow_trips WHERE payment_type = 1 AND fare_amount > 0 GROUP BY ALL"""

AIRPORT_TRIPS_MONTHLY = """WITH airports AS (
  SELECT DISTINCT CAST(LocationID AS BIGINT) AS zone_id FROM zone_lookup
  WHERE service_zone IN ('Airports', 'Airfield')
), e AS (
  SELECT 'yellow' AS service, source_month, PULocationID AS pu, DOLocationID AS do_ FROM yellow_trips
  UNION ALL SELECT 'green', source_month, PULocationID, DOLocationID FROM green_trips
  UNION ALL SELECT 'fhv', source_month, TRY_CAST(trunc(PUlocationID) AS BIGINT), TRY_CAST(trunc(DOlocationID) AS BIGINT)
  FROM fhv_trips
), u AS (
  SELECT service, source_month, pu AS zone_id, true AS is_pickup FROM e
  UNION ALL SELECT service, source_month, do_, false FROM e
)
SELECT service, source_month, zone_id, count(*) FILTER (WHERE is_pickup) AS pickups,
  count(*) FILTER (WHERE NOT is_pickup) AS dropoffs
FROM u WHERE zone_id IN (SELECT zone_id FROM airports) GROUP BY ALL"""

_TIMES = f"""
  SELECT 'yellow_trips' AS service, source_month, tpep_pickup_datetime AS pu, tpep_dropoff_datetime AS do_ FROM yellow_trips
  UNION ALL
  SELECT 'yellow_legacy_trips', source_month, {legacy_ts('Trip_Pickup_DateTime')}, {legacy_ts('Trip_Dropoff_DateTime')}
  FROM yellow_legacy_trips
  UNION ALL
  SELECT 'green_trips', source_month, lpep_pickup_datetime, lpep_dropoff_datetime FROM green_trips
  UNION ALL
  SELECT 'fhv_trips', source_month, pickup_datetime, dropOff_datetime FROM fhv_trips"""

LATE_ROW_REPORT = f"""WITH t AS ({_TIMES}),
m AS (SELECT *, strftime(pu, '%Y-%m') AS pm, CAST(source_month || '-01' AS TIMESTAMP) AS start FROM t)
SELECT service, source_month, count(*) AS rows,
  count(*) FILTER (WHERE pm < source_month) AS late,
  count(*) FILTER (WHERE pm > source_month) AS early,
  count(*) FILTER (WHERE pu IS NULL) AS untimed,
  CAST(max(floor((epoch_us(start) - epoch_us(pu)) / 86400000000.0)) FILTER (WHERE pm < source_month) AS INTEGER)
    AS max_lag_days
FROM m GROUP BY ALL"""

INVALID_TIME_REPORT = f"""WITH t AS ({_TIMES})
SELECT service, source_month, count(*) AS rows,
  count(*) FILTER (WHERE pu IS NULL OR do_ IS NULL) AS missing,
  count(*) FILTER (WHERE do_ < pu) AS reversed,
  count(*) FILTER (WHERE do_ = pu) AS zero,
  count(*) FILTER (WHERE epoch_us(do_) - epoch_us(pu) > 86400000000) AS overlong
FROM t GROUP BY ALL"""

_DUP = """SELECT '{t}' AS service, source_month, sum(n) AS rows, count(*) AS distinct_rows,
  sum(n) - count(*) AS extra_copies, count(*) FILTER (WHERE n > 1) AS repeated_groups
FROM (SELECT *, count(*) AS n FROM {t} GROUP BY ALL) GROUP BY source_month"""

DUPLICATE_TRIP_REPORT = "\nUNION ALL\n".join(
    _DUP.format(t=t) for t in ["yellow_trips", "yellow_legacy_trips", "green_trips", "fhv_trips"]
)

_NULLS = """SELECT '{t}' AS service, source_month, column_name, rows, rows - nonnull AS nulls FROM (
  UNPIVOT (SELECT source_month, count(*) AS rows, count(COLUMNS(* EXCLUDE (source_month)))
           FROM {t} GROUP BY source_month)
  ON COLUMNS(* EXCLUDE (source_month, rows)) INTO NAME column_name VALUE nonnull
)"""

NULL_PROFILE = "\nUNION ALL\n".join(
    _NULLS.format(t=t) for t in ["yellow_trips", "yellow_legacy_trips", "green_trips", "fhv_trips"]
)

UNKNOWN_ZONE_REPORT = """WITH e AS (
  SELECT 'yellow_trips' AS service, 'pickup' AS direction, PULocationID AS zone_id FROM yellow_trips
  UNION ALL SELECT 'yellow_trips', 'dropoff', DOLocationID FROM yellow_trips
  UNION ALL SELECT 'green_trips', 'pickup', PULocationID FROM green_trips
  UNION ALL SELECT 'green_trips', 'dropoff', DOLocationID FROM green_trips
  UNION ALL SELECT 'fhv_trips', 'pickup', TRY_CAST(trunc(PUlocationID) AS BIGINT) FROM fhv_trips
  UNION ALL SELECT 'fhv_trips', 'dropoff', TRY_CAST(trunc(DOlocationID) AS BIGINT) FROM fhv_trips
)
SELECT service, direction, zone_id, count(*) AS trips FROM e
WHERE zone_id IS NOT NULL AND zone_id NOT IN (SELECT LocationID FROM zone_lookup WHERE LocationID IS NOT NULL)
GROUP BY ALL"""

LEGACY_TIME_PARSE_REPORT = f"""WITH t AS (
  SELECT 'Trip_Pickup_DateTime' AS column_name, Trip_Pickup_DateTime AS text FROM yellow_legacy_trips
  UNION ALL SELECT 'Trip_Dropoff_DateTime', Trip_Dropoff_DateTime FROM yellow_legacy_trips
)
SELECT column_name, text, count(*) AS rows FROM t
WHERE text IS NOT NULL AND {legacy_ts('text')} IS NULL GROUP BY ALL"""

GEOJSON_ZONES = """WITH feats AS (
  SELECT unnest(json_extract(body, '$.features[*]')) AS f,
         generate_subscripts(json_extract(body, '$.features[*]'), 1) - 1 AS feature_index
  FROM zone_geojson
)
SELECT CAST(feature_index AS INTEGER) AS feature_index,
  TRY_CAST(json_extract_string(f, '$.properties.shape_area') AS DOUBLE) AS shape_area,
  TRY_CAST(TRY_CAST(json_extract_string(f, '$.properties.objectid') AS DOUBLE) AS INTEGER) AS objectid,
  TRY_CAST(json_extract_string(f, '$.properties.shape_leng') AS DOUBLE) AS shape_leng,
  TRY_CAST(TRY_CAST(json_extract_string(f, '$.properties.location_id') AS DOUBLE) AS INTEGER) AS location_id,
  json_extract_string(f, '$.properties.zone') AS zone,
  json_extract_string(f, '$.properties.borough') AS borough,
  CAST(json_extract(f, '$.geometry.coordinates') AS DOUBLE[][][][]) AS geometry
FROM feats WHERE json_extract_string(f, '$.geometry.type') = 'MultiPolygon'"""

ZONE_DIMENSION = f"""WITH g AS ({GEOJSON_ZONES}),
s AS (SELECT location_id, count(*) AS n, sum(shape_area) AS area FROM g GROUP BY location_id)
SELECT CAST(z.LocationID AS INTEGER) AS location_id, z.Borough AS borough, z.Zone AS zone, z.service_zone,
  coalesce(s.n, 0) AS feature_count, s.area AS shape_area
FROM zone_lookup z LEFT JOIN s ON s.location_id = z.LocationID"""

_GRID = """WITH p AS (
  SELECT CAST(floor((Start_Lon - CAST(-74.05 AS DOUBLE)) / CAST(0.002 AS DOUBLE)) AS INTEGER) AS grid_col,
         CAST(floor((CAST(40.85 AS DOUBLE) - Start_Lat) / CAST(0.0017 AS DOUBLE)) AS INTEGER) AS grid_row
  FROM yellow_legacy_trips
  WHERE Start_Lon IS NOT NULL AND Start_Lat IS NOT NULL AND NOT isnan(Start_Lon) AND NOT isnan(Start_Lat)
    AND Start_Lon >= -74.05 AND Start_Lon < -73.85 AND Start_Lat > 40.68 AND Start_Lat <= 40.85
), c AS (SELECT grid_row, grid_col, count(*) AS n FROM p GROUP BY ALL),
g AS (SELECT CAST(r AS INTEGER) AS grid_row, CAST(k AS INTEGER) AS grid_col FROM range(100) a(r), range(100) b(k))
"""

DENSITY_GRID = _GRID + """SELECT g.grid_row, g.grid_col, coalesce(c.n, 0) AS trip_count,
  CAST(-74.05 AS DOUBLE) + g.grid_col * CAST(0.002 AS DOUBLE) AS xmin,
  CAST(-74.05 AS DOUBLE) + (g.grid_col + 1) * CAST(0.002 AS DOUBLE) AS xmax,
  CAST(40.85 AS DOUBLE) - (g.grid_row + 1) * CAST(0.0017 AS DOUBLE) AS ymin,
  CAST(40.85 AS DOUBLE) - g.grid_row * CAST(0.0017 AS DOUBLE) AS ymax
FROM g LEFT JOIN c USING (grid_row, grid_col)"""

DENSITY_CLASSES = _GRID + """SELECT g.grid_row, g.grid_col, coalesce(c.n, 0) AS trip_count,
  CAST(CASE WHEN coalesce(c.n, 0) <= 0 THEN 4294967040 WHEN c.n <= 10 THEN 4292730367
            WHEN c.n <= 50 THEN 4287138047 WHEN c.n <= 100 THEN 4278190335 ELSE 0 END AS BIGINT) AS rgba
FROM g LEFT JOIN c USING (grid_row, grid_col)"""

ZONE_LOOKUP = "SELECT LocationID, Borough, Zone, service_zone FROM zone_lookup"
READ_WITH_SCHEMA = ZONE_LOOKUP + "\nUNION ALL SELECT NULL, 'Test', 'Test', NULL"
READ_CSV_MAPPED = """SELECT CAST(LocationID AS BIGINT) AS location_id,
  trim(Zone) || ' (' || trim(Borough) || ')' AS zone_label FROM zone_lookup"""

HEAT_MAP_STREAM = """SELECT PULocationID AS zone_id, date_trunc('hour', tpep_pickup_datetime) AS pickup_ts,
  CAST(sum(CASE WHEN passenger_count IS NULL THEN 0 ELSE TRY_CAST(trunc(passenger_count) AS INTEGER) END) AS BIGINT)
    AS passenger_count
FROM yellow_trips WHERE tpep_pickup_datetime IS NOT NULL GROUP BY ALL"""

ZONE_POPULARITY_STREAM = """WITH c AS (
  SELECT TRY_CAST(trunc(PUlocationID) AS BIGINT) AS zone_id, count(*) AS trips
  FROM fhv_trips WHERE PUlocationID IS NOT NULL GROUP BY ALL
)
SELECT zone_id, trips, CAST(rank() OVER (ORDER BY trips DESC) AS INTEGER) AS rank FROM c"""

LATE_ARRIVAL_STREAM = """SELECT source_month, count(*) AS rows,
  count(*) FILTER (WHERE strftime(tpep_pickup_datetime, '%Y-%m') < source_month) AS late
FROM yellow_trips GROUP BY ALL"""

LEGACY_ZONE_ASSIGN_STREAM = f"""WITH {TRIP_ENDS_CTE}
SELECT Start_Lon, Start_Lat, pu_zone AS PULocationID, do_zone AS DOLocationID FROM legacy_zoned"""

HEAT_MAP_UPSERT = HEAT_MAP_DAILY.replace(
    "FROM yellow_trips WHERE tpep_pickup_datetime IS NOT NULL",
    "FROM yellow_trips WHERE tpep_pickup_datetime IS NOT NULL"
    " AND source_month NOT IN ('2019-01', '2019-02', '2019-03')",
)

BY_QUERY = {
    "heat_map_daily": HEAT_MAP_DAILY,
    "heat_map_incremental": HEAT_MAP_DAILY,
    "result_round_trip": HEAT_MAP_DAILY,
    "heat_map_upsert": HEAT_MAP_UPSERT,
    "heat_map_stream": HEAT_MAP_STREAM,
    "zone_popularity_stream": ZONE_POPULARITY_STREAM,
    "late_arrival_stream": LATE_ARRIVAL_STREAM,
    "legacy_zone_assign_stream": LEGACY_ZONE_ASSIGN_STREAM,
    "yellow_trips_clean": YELLOW_TRIPS_CLEAN,
    "yellow_legacy_clean": YELLOW_LEGACY_CLEAN,
    "green_trips_clean": GREEN_TRIPS_CLEAN,
    "conform_schema": GREEN_TRIPS_CLEAN,
    "conform_quarantine": CONFORM_QUARANTINE,
    "fhv_trips_clean": FHV_TRIPS_CLEAN,
    "trips_before": TRIPS_BEFORE,
    "cast_or_zero": CAST_OR_ZERO,
    "cast_nullable": CAST_NULLABLE,
    "payment_recode": PAYMENT_RECODE,
    "ensure_column": ENSURE_COLUMN,
    "dedup_trips": DEDUP_TRIPS,
    "monthly_scan": MONTHLY_SCAN,
    "sample_trips": SAMPLE_TRIPS,
    "green_pickups": GREEN_PICKUPS,
    "fhv_pickups": FHV_PICKUPS,
    "yellow_pickups": YELLOW_PICKUPS,
    "bucket_pickups": BUCKET_PICKUPS,
    "assign_pickup_zone": ASSIGN_PICKUP_ZONE,
    "assign_dropoff_zone": ASSIGN_DROPOFF_ZONE,
    "legacy_zone_coverage": LEGACY_ZONE_COVERAGE,
    "upgrade_legacy": UPGRADE_LEGACY,
    "yellow_all_years": YELLOW_ALL_YEARS,
    "zone_trip_counts": ZONE_TRIP_COUNTS,
    "zone_popularity": ZONE_POPULARITY,
    "zone_popularity_top_k": ZONE_POPULARITY_TOP_K,
    "zone_popularity_by_year": ZONE_POPULARITY_BY_YEAR,
    "od_matrix": OD_MATRIX,
    "borough_flows": BOROUGH_FLOWS,
    "service_share_by_zone": SERVICE_SHARE_BY_ZONE,
    "with_zone_names": WITH_ZONE_NAMES,
    "borough_daily_passengers": BOROUGH_DAILY_PASSENGERS,
    "zone_hour_of_week_profile": ZONE_HOUR_OF_WEEK_PROFILE,
    "monthly_trip_volume": MONTHLY_TRIP_VOLUME,
    "revenue_by_zone_month": REVENUE_BY_ZONE_MONTH,
    "fare_per_mile_by_month": FARE_PER_MILE_BY_MONTH,
    "trip_duration_stats": TRIP_DURATION_STATS,
    "base_activity": BASE_ACTIVITY,
    "shared_ride_share": SHARED_RIDE_SHARE,
    "tip_share_by_zone": TIP_SHARE_BY_ZONE,
    "airport_trips_monthly": AIRPORT_TRIPS_MONTHLY,
    "late_row_report": LATE_ROW_REPORT,
    "invalid_time_report": INVALID_TIME_REPORT,
    "duplicate_trip_report": DUPLICATE_TRIP_REPORT,
    "null_profile": NULL_PROFILE,
    "unknown_zone_report": UNKNOWN_ZONE_REPORT,
    "legacy_time_parse_report": LEGACY_TIME_PARSE_REPORT,
    "geojson_zones": GEOJSON_ZONES,
    "zone_dimension": ZONE_DIMENSION,
    "density_grid": DENSITY_GRID,
    "density_classes": DENSITY_CLASSES,
    "heat_map_hourly": HEAT_MAP_HOURLY,
    "heat_map_half_day": HEAT_MAP_HALF_DAY,
    "heat_map_by_service": HEAT_MAP_BY_SERVICE,
    "heat_map_preview": HEAT_MAP_PREVIEW,
    "combined_pickups": COMBINED_PICKUPS,
    "trip_archive": TRIP_ARCHIVE,
    "trips_in_progress": TRIPS_IN_PROGRESS,
    "shareable_trips": SHAREABLE_TRIPS,
    "anonymous_flows": ANONYMOUS_FLOWS,
    "travel_times": TRAVEL_TIMES,
    "unusual_demand": UNUSUAL_DEMAND,
}


def all_sql() -> dict[str, str]:
    return dict(BY_QUERY)


def sql_for(name: str) -> str:
    return BY_QUERY[name]
