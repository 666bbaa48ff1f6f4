"""Reference SQL (DuckDB dialect) stating what the jobs return, used to test them.

Each query reads the input tables as views under their own names (``traj_points``, ``roads``,
...). The SQL uses different algorithms from the Spark jobs where it can: map matching uses one
coarse fixed grid and compares the unsettled points with every road segment.
"""

from __future__ import annotations

_NUM = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
_PAIR_SQUARE = rf"\[\s*({_NUM})\s*,\s*({_NUM})\s*\]"
_PAIR_ROUND = rf"\(\s*({_NUM})\s*,\s*({_NUM})\s*\)"
_PAIR_ANY = rf"[\[(]\s*({_NUM})\s*,\s*({_NUM})\s*[\])]"


def _parsed(table: str) -> str:
    """Distinct rows of a point table with trimmed text ``t``, parsed ``lon``/``lat`` and ``ts``."""
    return f"""
    SELECT *,
      CASE WHEN (regexp_full_match(t, '{_PAIR_SQUARE}') OR regexp_full_match(t, '{_PAIR_ROUND}'))
           AND isfinite(TRY_CAST(regexp_extract(t, '{_PAIR_ANY}', 1) AS DOUBLE))
           AND isfinite(TRY_CAST(regexp_extract(t, '{_PAIR_ANY}', 2) AS DOUBLE))
      THEN TRY_CAST(regexp_extract(t, '{_PAIR_ANY}', 1) AS DOUBLE) END AS lon,
      CASE WHEN (regexp_full_match(t, '{_PAIR_SQUARE}') OR regexp_full_match(t, '{_PAIR_ROUND}'))
           AND isfinite(TRY_CAST(regexp_extract(t, '{_PAIR_ANY}', 1) AS DOUBLE))
           AND isfinite(TRY_CAST(regexp_extract(t, '{_PAIR_ANY}', 2) AS DOUBLE))
      THEN TRY_CAST(regexp_extract(t, '{_PAIR_ANY}', 2) AS DOUBLE) END AS lat,
      CAST(TRY_CAST(NULLIF(trim(time), '') AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS TIMESTAMP) AS ts
    FROM (SELECT DISTINCT ON (point_id) *,
                 regexp_replace(coordinates, '^\\s+|\\s+$', '', 'g') AS t
          FROM {table} ORDER BY point_id)"""


def _gcj_inverse(lon: str, lat: str) -> tuple[str, str]:
    """SQL for the one-step GCJ-02 to WGS-84 inverse."""
    x, y = f"({lon} - 105.0)", f"({lat} - 35.0)"
    tlat = (f"(-100.0 + 2.0*{x} + 3.0*{y} + 0.2*{y}*{y} + 0.1*{x}*{y} + 0.2*sqrt(abs({x}))"
            f" + (20.0*sin(6.0*{x}*pi()) + 20.0*sin(2.0*{x}*pi()))*2.0/3.0"
            f" + (20.0*sin({y}*pi()) + 40.0*sin({y}/3.0*pi()))*2.0/3.0"
            f" + (160.0*sin({y}/12.0*pi()) + 320.0*sin({y}*pi()/30.0))*2.0/3.0)")
    tlon = (f"(300.0 + {x} + 2.0*{y} + 0.1*{x}*{x} + 0.1*{x}*{y} + 0.1*sqrt(abs({x}))"
            f" + (20.0*sin(6.0*{x}*pi()) + 20.0*sin(2.0*{x}*pi()))*2.0/3.0"
            f" + (20.0*sin({x}*pi()) + 40.0*sin({x}/3.0*pi()))*2.0/3.0"
            f" + (150.0*sin({x}/12.0*pi()) + 300.0*sin({x}/30.0*pi()))*2.0/3.0)")
    rad = f"({lat}/180.0*pi())"
    magic = f"(1.0 - 0.00669342162296594323*sin({rad})*sin({rad}))"
    dlat = (f"(({tlat}*180.0) / ((6378245.0*(1.0 - 0.00669342162296594323))"
            f" / ({magic}*sqrt({magic}))*pi()))")
    dlon = f"(({tlon}*180.0) / (6378245.0/sqrt({magic})*cos({rad})*pi()))"
    return f"({lon}*2.0 - ({lon} + {dlon}))", f"({lat}*2.0 - ({lat} + {dlat}))"


_WLON, _WLAT = _gcj_inverse("lon", "lat")

# Road segments from WKT: one row per consecutive vertex pair.
ROAD_SEGMENTS_CTE = r"""
road_vertices AS (
  SELECT id AS road_id, i - 1 AS vno,
         CAST(regexp_split_to_array(trim(v), '\s+')[1] AS DOUBLE) AS vx,
         CAST(regexp_split_to_array(trim(v), '\s+')[2] AS DOUBLE) AS vy
  FROM (SELECT id, unnest(pairs) AS v, generate_subscripts(pairs, 1) AS i
        FROM (SELECT id, regexp_split_to_array(
                  regexp_extract(geometry, '\(\s*(.*?)\s*\)', 1), '\s*,\s*') AS pairs
              FROM roads))),
road_segments AS (
  SELECT a.road_id, a.vno AS part, a.vx AS x1, a.vy AS y1,
         coalesce(b.vx, a.vx) AS x2, coalesce(b.vy, a.vy) AS y2
  FROM road_vertices a LEFT JOIN road_vertices b
    ON a.road_id = b.road_id AND b.vno = a.vno + 1
  WHERE b.vno IS NOT NULL
     OR (a.vno = 0 AND NOT EXISTS (SELECT 1 FROM road_vertices c
                                   WHERE c.road_id = a.road_id AND c.vno = 1)))"""

# Cell size of the oracle's coarse candidate grid, in degrees. A point whose best candidate
# lies within 0.99 cells is settled; the rest are compared with every segment.
_ORACLE_CELL = 0.004


def _segment_d2(points: str, segments: str) -> str:
    """Candidate rows ``point_id, d2, road_id, part, qx, qy`` for a points-segments relation."""
    return f"""
  SELECT point_id, (px - qx)*(px - qx) + (py - qy)*(py - qy) AS d2, road_id, part, qx, qy
  FROM (SELECT point_id, px, py, road_id, part, x1 + u*(x2-x1) AS qx, y1 + u*(y2-y1) AS qy
        FROM (SELECT *, CASE WHEN u0 < 0 THEN 0.0 WHEN u0 > 1 THEN 1.0 ELSE u0 END AS u
              FROM (SELECT p.point_id, p.px, p.py, s.road_id, s.part, s.x1, s.y1, s.x2, s.y2,
                           CASE WHEN (s.x2-s.x1)*(s.x2-s.x1) + (s.y2-s.y1)*(s.y2-s.y1) > 0
                                THEN ((p.px-s.x1)*(s.x2-s.x1) + (p.py-s.y1)*(s.y2-s.y1))
                                     / ((s.x2-s.x1)*(s.x2-s.x1) + (s.y2-s.y1)*(s.y2-s.y1))
                                ELSE 0.0 END AS u0
                    FROM {points} p{segments})))"""


def nearest_segment_ctes(points: str, prefix: str) -> str:
    """CTEs ending in ``{prefix}_best(point_id, d2, road_id, part, qx, qy)``: the nearest
    segment of every row of ``points(point_id, px, py)``, ties to the lowest road id, then
    segment."""
    g = _ORACLE_CELL
    return f"""
{prefix}_cells AS (
  SELECT *, unnest(generate_series(CAST(floor(least(y1, y2)/{g}) AS BIGINT) - 1,
                                   CAST(floor(greatest(y1, y2)/{g}) AS BIGINT) + 1)) AS cy
  FROM (SELECT *, unnest(generate_series(CAST(floor(least(x1, x2)/{g}) AS BIGINT) - 1,
                                         CAST(floor(greatest(x1, x2)/{g}) AS BIGINT) + 1)) AS cx
        FROM road_segments)),
{prefix}_grid AS (
  SELECT point_id, min(struct_pack(d2 := d2, road_id := road_id, part := part,
                                   qx := qx, qy := qy)) AS b
  FROM ({_segment_d2(points, f" JOIN {prefix}_cells s"
                             f" ON s.cx = CAST(floor(p.px/{g}) AS BIGINT)"
                             f" AND s.cy = CAST(floor(p.py/{g}) AS BIGINT)")})
  GROUP BY point_id),
{prefix}_rest AS (
  SELECT p.* FROM {points} p LEFT JOIN {prefix}_grid r USING (point_id)
  WHERE r.b IS NULL OR r.b.d2 >= {0.99 * g}*{0.99 * g}),
{prefix}_full AS (
  SELECT point_id, min(struct_pack(d2 := d2, road_id := road_id, part := part,
                                   qx := qx, qy := qy)) AS b
  FROM ({_segment_d2(prefix + "_rest", ", road_segments s")})
  GROUP BY point_id),
{prefix}_best AS (
  SELECT point_id, b.d2 AS d2, b.road_id AS road_id, b.part AS part, b.qx AS qx, b.qy AS qy
  FROM (SELECT * FROM {prefix}_grid WHERE b.d2 < {0.99 * g}*{0.99 * g}
        UNION ALL SELECT * FROM {prefix}_full))"""


def history_matches_ctes(table: str = "traj_points") -> str:
    """CTEs ``hist`` (valid distinct points, GCJ ``lon``/``lat``, WGS ``px``/``py``, ``ts``)
    and ``matches`` (``point_id``, ``road_id``, ``qx``, ``qy``, ``d2``) by brute force."""
    return f"""
hist AS (
  SELECT point_id, trajectory_id, entity_id, ts, lon, lat, {_WLON} AS px, {_WLAT} AS py
  FROM ({_parsed(table)}) WHERE lon IS NOT NULL),
{ROAD_SEGMENTS_CTE},
{nearest_segment_ctes("hist", "hm")},
matches AS (SELECT point_id, road_id, qx, qy, d2 FROM hm_best)"""


MAP_MATCH_HISTORY_SQL = f"""
WITH {history_matches_ctes()}
SELECT h.point_id, h.trajectory_id, h.px AS lon, h.py AS lat, m.road_id AS matched_road_id,
       m.qx AS snap_lon, m.qy AS snap_lat
FROM hist h JOIN matches m USING (point_id)
"""

GCJ_TO_WGS84_SQL = f"""
SELECT point_id, trajectory_id, {_WLON} AS lon, {_WLAT} AS lat
FROM ({_parsed("traj_points")}) WHERE lon IS NOT NULL
"""


def _valid(table: str) -> str:
    """Distinct valid points of a feed: ``point_id, trajectory_id, entity_id, ts, lon, lat``."""
    return f"""(SELECT point_id, trajectory_id, entity_id, ts, lon, lat
            FROM ({_parsed(table)}) WHERE lon IS NOT NULL)"""


def _timed(table: str = "traj_points") -> str:
    """Distinct valid points that carry a time."""
    return f"(SELECT * FROM {_valid(table)} WHERE ts IS NOT NULL)"


NORMALIZE_TIME_SQL = f"""
SELECT point_id, ts AS time FROM ({_parsed("traj_points")})
"""

# Tolerant parse of every row (repeats kept): exactly two numbers in square or round brackets.
CLEAN_LONLAT_SQL = f"""
SELECT point_id, trajectory_id,
       CAST(regexp_extract(t, '{_PAIR_ANY}', 1) AS DOUBLE) AS lon,
       CAST(regexp_extract(t, '{_PAIR_ANY}', 2) AS DOUBLE) AS lat
FROM (SELECT *, regexp_replace(coordinates, '^\\s+|\\s+$', '', 'g') AS t FROM jump_tasks)
WHERE (regexp_full_match(t, '{_PAIR_SQUARE}') OR regexp_full_match(t, '{_PAIR_ROUND}'))
  AND isfinite(TRY_CAST(regexp_extract(t, '{_PAIR_ANY}', 1) AS DOUBLE))
  AND isfinite(TRY_CAST(regexp_extract(t, '{_PAIR_ANY}', 2) AS DOUBLE))
"""

ORDER_POINTS_SQL = f"""
SELECT point_id, trajectory_id, ts AS time,
       CAST(row_number() OVER (PARTITION BY trajectory_id ORDER BY ts NULLS LAST, point_id) - 1
            AS INTEGER) AS seq
FROM {_valid("traj_points")}
"""

ASSIGN_DENSE_POINT_IDS_SQL = f"""
SELECT point_id, row_number() OVER (ORDER BY point_id) - 1 AS dense_id
FROM {_valid("traj_points")}
"""

DUPLICATE_TIMESTAMPS_SQL = f"""
SELECT trajectory_id, ts AS time, count(*) AS n_points
FROM ({_parsed("traj_points")}) WHERE ts IS NOT NULL
GROUP BY trajectory_id, ts HAVING count(*) > 1
"""

DEDUP_TIMESTAMPS_SQL = f"""
SELECT point_id, trajectory_id, ts AS time, lon, lat FROM {_timed()}
QUALIFY row_number() OVER (PARTITION BY trajectory_id, ts ORDER BY point_id) = 1
"""

EXACT_DUPLICATE_ROWS_SQL = """
SELECT point_id, sum(n) AS n_rows, count(*) AS n_versions
FROM (SELECT point_id, type, time, entity_id, coordinates, trajectory_id, count(*) AS n
      FROM traj_points GROUP BY ALL)
GROUP BY point_id HAVING sum(n) > 1
"""


def _form_counts(table: str) -> str:
    num = _NUM
    item = f"(?:{num}|null|None)"
    items = rf"[\[(]\s*(?:{item}(?:\s*,\s*{item})*)?\s*[\])]"
    return f"""
SELECT '{table}' AS table_name, category, count(*) AS n_points FROM (
  SELECT CASE
    WHEN coordinates IS NULL THEN 'null'
    WHEN t = '' THEN 'empty'
    WHEN regexp_full_match(t, '{_PAIR_SQUARE}') AND ok THEN 'list'
    WHEN regexp_full_match(t, '{_PAIR_ROUND}') AND ok THEN 'tuple'
    WHEN regexp_full_match(t, '{items}') AND n_items <> 2 THEN 'wrong_count'
    WHEN regexp_full_match(t, '{items}') AND n_items = 2 AND regexp_matches(t, 'null|None')
      THEN 'null_item'
    ELSE 'unreadable' END AS category
  FROM (SELECT *,
          coalesce(isfinite(TRY_CAST(regexp_extract(t, '{_PAIR_ANY}', 1) AS DOUBLE))
                   AND isfinite(TRY_CAST(regexp_extract(t, '{_PAIR_ANY}', 2) AS DOUBLE)),
                   false) AS ok,
          CASE WHEN trim(regexp_replace(t, '^[\\[(]|[\\])]$', '', 'g')) = '' THEN 0
               ELSE len(string_split(regexp_replace(t, '^[\\[(]|[\\])]$', '', 'g'), ','))
          END AS n_items
        FROM (SELECT DISTINCT ON (point_id) point_id, coordinates,
                     regexp_replace(coordinates, '^\\s+|\\s+$', '', 'g') AS t
              FROM {table} ORDER BY point_id)))
GROUP BY category"""


COORDINATE_QUALITY_REPORT_SQL = " UNION ALL ".join(
    _form_counts(t) for t in ("traj_points", "eta_tasks", "jump_tasks"))

# Legs between consecutive timed points of a trip, ordered by time then point_id.
_LEGS = f"""
(SELECT *, coalesce((epoch_us(ts) - epoch_us(p_ts)) / 60000000.0, 0.0) AS leg_minutes,
        coalesce(sqrt((lon - p_lon) * (lon - p_lon) + (lat - p_lat) * (lat - p_lat)), 0.0)
          AS leg_distance
 FROM (SELECT *, lag(ts) OVER w AS p_ts, lag(lon) OVER w AS p_lon, lag(lat) OVER w AS p_lat
       FROM {_timed()}
       WINDOW w AS (PARTITION BY trajectory_id ORDER BY ts, point_id)))"""

HISTORY_LEGS_SQL = f"""
SELECT point_id, trajectory_id, leg_minutes, leg_distance,
       CASE WHEN leg_minutes = 0 THEN 0.0 ELSE leg_distance / leg_minutes END AS leg_speed
FROM {_LEGS}
"""

FILL_LEG_GAPS_SQL = f"""
SELECT point_id, trajectory_id, leg_minutes,
       coalesce(leg_minutes,
                first_value(leg_minutes IGNORE NULLS) OVER (
                  PARTITION BY trajectory_id ORDER BY point_id
                  ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING),
                0.0) AS filled_minutes
FROM (SELECT *, CASE WHEN row_number() OVER w = 1 THEN 0.0
                     ELSE (epoch_us(ts) - epoch_us(lag(ts) OVER w)) / 60000000.0 END
                  AS leg_minutes
      FROM {_valid("traj_points")} WINDOW w AS (PARTITION BY trajectory_id ORDER BY point_id))
"""

TRIP_SUMMARY_SQL = f"""
SELECT trajectory_id, min(entity_id) AS entity_id, count(*) AS n_points,
       min(ts) AS start_time, max(ts) AS end_time,
       (epoch_us(max(ts)) - epoch_us(min(ts))) / 1e6 AS duration_s,
       sum(leg_distance) AS path_deg
FROM {_LEGS} GROUP BY trajectory_id
"""

TERMINAL_POINTS_SQL = f"""
SELECT trajectory_id, point_id, ts AS time, lon, lat
FROM (SELECT *, count(*) OVER (PARTITION BY trajectory_id) AS n FROM {_timed()})
WHERE n >= 2
QUALIFY row_number() OVER (PARTITION BY trajectory_id ORDER BY ts DESC, point_id DESC) = 1
"""

FILTER_SHORT_TRAJECTORIES_SQL = f"""
SELECT point_id, trajectory_id FROM {_timed()}
QUALIFY count(*) OVER (PARTITION BY trajectory_id) >= 2
"""

OUT_OF_ORDER_POINTS_SQL = f"""
SELECT point_id, trajectory_id, ts AS time,
       (epoch_us(latest) - epoch_us(ts)) / 1e6 AS lag_s
FROM (SELECT *, max(ts) OVER (PARTITION BY trajectory_id ORDER BY point_id
                              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest
      FROM ({_parsed("traj_points")}) WHERE ts IS NOT NULL)
WHERE latest > ts
"""

TOP_VEHICLES_BY_POINTS_SQL = """
WITH pts AS (SELECT DISTINCT ON (point_id) point_id, trajectory_id, entity_id
             FROM traj_points ORDER BY point_id),
per AS (SELECT entity_id, count(*) AS n_points, count(DISTINCT trajectory_id) AS n_trajectories
        FROM pts GROUP BY entity_id)
SELECT CAST(row_number() OVER (ORDER BY n_points DESC, entity_id) AS INTEGER) AS rank,
       entity_id, n_points, n_trajectories, n_points / (SELECT count(*) FROM pts) AS share
FROM per ORDER BY n_points DESC, entity_id LIMIT 10
"""

VEHICLE_DAILY_DISTANCE_SQL = f"""
SELECT entity_id, CAST(ts AS DATE) AS day, count(DISTINCT trajectory_id) AS n_trajectories,
       count(*) AS n_points, sum(leg_distance) AS distance_deg
FROM {_LEGS} GROUP BY entity_id, CAST(ts AS DATE)
"""

# One-second ticks from each trip's first fix to its last; each tick takes the latest fix at or
# before it and the earliest at or after it (as-of joins), interpolated linearly in time.
RESAMPLE_INTERPOLATE_SQL = f"""
WITH fixes AS ({DEDUP_TIMESTAMPS_SQL}),
fx AS (SELECT trajectory_id, epoch_us(time) AS us, lon, lat FROM fixes),
ticks AS (
  SELECT trajectory_id, unnest(generate_series(CAST(ceil(min(us) / 1e6) AS BIGINT),
                                               CAST(floor(max(us) / 1e6) AS BIGINT))) AS s
  FROM fx GROUP BY trajectory_id),
anchored AS (
  SELECT t.trajectory_id, t.s, a.us AS us0, a.lon AS lon0, a.lat AS lat0
  FROM ticks t ASOF JOIN fx a ON t.trajectory_id = a.trajectory_id AND a.us <= t.s * 1000000),
both_sides AS (
  SELECT x.*, b.us AS us1, b.lon AS lon1, b.lat AS lat1
  FROM anchored x ASOF JOIN (SELECT trajectory_id, -us AS neg_us, us, lon, lat FROM fx) b
    ON x.trajectory_id = b.trajectory_id AND b.neg_us <= -(x.s * 1000000))
SELECT trajectory_id, make_timestamp(s * 1000000) AS time,
       CASE WHEN us0 = s * 1000000 OR us1 = us0 THEN lon0
            ELSE lon0 + (lon1 - lon0) * ((s * 1000000 - us0) / (us1 - us0)) END AS lon,
       CASE WHEN us0 = s * 1000000 OR us1 = us0 THEN lat0
            ELSE lat0 + (lat1 - lat0) * ((s * 1000000 - us0) / (us1 - us0)) END AS lat
FROM both_sides
"""

SPLIT_LABELLED_ROADS_SQL = """
SELECT id, highway, highway IS NOT NULL AS labelled FROM roads
"""

ROAD_TRAFFIC_SQL = f"""
WITH {history_matches_ctes()}
SELECT r.id AS road_id, count(DISTINCT h.trajectory_id) AS n_trajectories
FROM roads r LEFT JOIN matches m ON m.road_id = r.id LEFT JOIN hist h USING (point_id)
GROUP BY r.id
"""

ROAD_TRANSITION_COUNTS_SQL = f"""
WITH {history_matches_ctes()},
seq AS (SELECT h.trajectory_id, m.road_id,
               lag(m.road_id) OVER (PARTITION BY h.trajectory_id ORDER BY h.ts, h.point_id)
                 AS prev_road
        FROM hist h JOIN matches m USING (point_id) WHERE h.ts IS NOT NULL)
SELECT prev_road AS from_road_id, road_id AS to_road_id, count(*) AS n_transitions,
       count(DISTINCT trajectory_id) AS n_trajectories
FROM seq WHERE prev_road IS NOT NULL AND prev_road <> road_id
GROUP BY prev_road, road_id
"""

DROP_TERMINAL_POINTS_SQL = """
SELECT point_id, trajectory_id, coordinates
FROM (SELECT DISTINCT ON (point_id) * FROM jump_tasks ORDER BY point_id)
QUALIFY point_id < max(point_id) OVER (PARTITION BY trajectory_id)
"""


INGEST_HISTORY_POINTS_SQL = f"""
SELECT point_id, trajectory_id, entity_id, ts AS time, lon, lat FROM {_valid("traj_points")}
"""

MAX_PREFIX_LENGTH_SQL = f"""
SELECT CAST(max(n - 1) AS INTEGER) AS max_prefix_length, count(*) AS n_examples
FROM (SELECT trajectory_id, count(*) AS n FROM {_timed()} GROUP BY trajectory_id HAVING n >= 2)
"""

LEG_TRAVEL_TIME_SQL = f"""
SELECT point_id, trajectory_id, stand_in_speed,
       CASE WHEN stand_in_speed = 0 THEN 0.0 ELSE leg_distance / stand_in_speed END
         AS travel_minutes
FROM (SELECT *, avg(leg_speed) OVER (PARTITION BY trajectory_id) AS stand_in_speed
      FROM ({HISTORY_LEGS_SQL}))
"""

ARRIVAL_TIMES_REPLAY_SQL = f"""
SELECT point_id, trajectory_id,
       60.0 * sum(CASE WHEN p_ts IS NULL OR leg_speed = 0 THEN 0.0
                       ELSE leg_distance / leg_speed END)
         OVER (PARTITION BY trajectory_id ORDER BY ts, point_id
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS arrival_offset_s,
       (epoch_us(ts) - epoch_us(min(ts) OVER (PARTITION BY trajectory_id))) / 1e6
         AS observed_offset_s
FROM (SELECT *, CASE WHEN leg_minutes = 0 THEN 0.0 ELSE leg_distance / leg_minutes END
                  AS leg_speed FROM {_LEGS})
"""

# Timed matched history points with their leg speed and their road's attributes.
_ENRICHED_CTES = f"""{history_matches_ctes()},
legs AS (
  SELECT h.point_id, h.trajectory_id, h.ts, m.road_id,
         coalesce((epoch_us(h.ts) - epoch_us(lag(h.ts) OVER w)) / 60000000.0, 0.0) AS minutes,
         coalesce(sqrt((h.lon - lag(h.lon) OVER w) * (h.lon - lag(h.lon) OVER w)
                       + (h.lat - lag(h.lat) OVER w) * (h.lat - lag(h.lat) OVER w)), 0.0)
           AS distance,
         lag(h.ts) OVER w IS NULL AS is_first
  FROM hist h JOIN matches m USING (point_id) WHERE h.ts IS NOT NULL
  WINDOW w AS (PARTITION BY h.trajectory_id ORDER BY h.ts, h.point_id)),
enriched AS (
  SELECT l.point_id, l.trajectory_id, l.ts AS time,
         CASE WHEN l.minutes = 0 THEN 0.0 ELSE l.distance / l.minutes END AS leg_speed,
         l.road_id AS matched_road_id, r.highway, r.lanes, r.tunnel, r.bridge, r.roundabout,
         r.oneway, l.is_first
  FROM legs l LEFT JOIN roads r ON r.id = l.road_id)"""

MATCHED_HISTORY_ENRICHED_SQL = f"""
WITH {_ENRICHED_CTES}
SELECT point_id, trajectory_id, time, leg_speed, matched_road_id, highway, lanes, tunnel,
       bridge, roundabout, oneway
FROM enriched
"""

COMPLETE_SPEED_CASES_SQL = f"""
WITH {_ENRICHED_CTES}
SELECT point_id, highway, lanes, tunnel, bridge, roundabout, oneway, leg_speed
FROM enriched
WHERE highway IS NOT NULL AND lanes IS NOT NULL AND tunnel IS NOT NULL AND bridge IS NOT NULL
  AND roundabout IS NOT NULL AND oneway IS NOT NULL AND leg_speed IS NOT NULL
"""

REGRESSION_ERRORS_STANDIN_SQL = f"""
WITH {_ENRICHED_CTES},
scored AS (SELECT leg_speed, avg(leg_speed) OVER (PARTITION BY highway) AS standin FROM enriched)
SELECT count(*) AS n, avg(abs(leg_speed - standin)) AS mae,
       avg((leg_speed - standin) * (leg_speed - standin)) AS mse
FROM scored
"""

ROAD_CLASS_HOURLY_SPEED_SQL = f"""
WITH {_ENRICHED_CTES}
SELECT highway, CAST(hour(time) AS INTEGER) AS hour, count(*) AS n_legs,
       avg(leg_speed) AS mean_speed
FROM enriched WHERE NOT is_first GROUP BY highway, hour(time)
"""

# Last and next-to-last matched road of trips with two or more timed matched points.
_LAST_TWO_CTES = f"""{history_matches_ctes()},
ordered AS (
  SELECT h.trajectory_id, m.road_id,
         lag(m.road_id) OVER (PARTITION BY h.trajectory_id ORDER BY h.ts, h.point_id) AS prev,
         row_number() OVER (PARTITION BY h.trajectory_id ORDER BY h.ts DESC, h.point_id DESC)
           AS back
  FROM hist h JOIN matches m USING (point_id) WHERE h.ts IS NOT NULL),
last_two AS (SELECT trajectory_id, road_id AS last_road, prev AS previous_road
             FROM ordered WHERE back = 1 AND prev IS NOT NULL)"""

NEXT_HOP_STAY_BASELINE_SQL = f"""
WITH {_LAST_TWO_CTES}
SELECT count(*) AS n_examples,
       coalesce(sum(CASE WHEN last_road = previous_road THEN 1 ELSE 0 END), 0) AS n_stay,
       CASE WHEN count(*) = 0 THEN 0.0
            ELSE sum(CASE WHEN last_road = previous_road THEN 1 ELSE 0 END) / count(*) END
         AS stay_accuracy
FROM last_two
"""

ENCODE_ROAD_LABELS_SQL = f"""
WITH {_LAST_TWO_CTES}
SELECT road_id, CAST(row_number() OVER (ORDER BY road_id) - 1 AS INTEGER) AS code
FROM (SELECT DISTINCT last_road AS road_id FROM last_two)
"""

# Stand-in road class: the most frequent class among labelled roads of the same lane count,
# ties to the lowest class; the overall most frequent class otherwise.
_STANDIN_CTES = """
lab AS (SELECT * FROM roads WHERE highway IS NOT NULL),
by_lanes AS (
  SELECT lanes, highway AS mode FROM (SELECT lanes, highway, count(*) AS n FROM lab
                                      WHERE lanes IS NOT NULL GROUP BY lanes, highway)
  QUALIFY row_number() OVER (PARTITION BY lanes ORDER BY n DESC, highway) = 1),
overall AS (
  SELECT highway AS mode FROM (SELECT highway, count(*) AS n FROM lab GROUP BY highway)
  ORDER BY n DESC, highway LIMIT 1),
standin AS (
  SELECT r.id, r.highway, CAST(coalesce(b.mode, (SELECT mode FROM overall)) AS INTEGER) AS pred
  FROM roads r LEFT JOIN by_lanes b ON r.lanes = b.lanes)"""

PREDICTION_ACCURACY_STANDIN_SQL = f"""
WITH {_STANDIN_CTES}
SELECT count(*) AS n, coalesce(sum(CASE WHEN pred = highway THEN 1 ELSE 0 END), 0) AS n_correct,
       CASE WHEN count(*) = 0 THEN 0.0
            ELSE sum(CASE WHEN pred = highway THEN 1 ELSE 0 END) / count(*) END AS accuracy
FROM standin WHERE highway IS NOT NULL
"""

IMPUTE_ROAD_CLASS_STANDIN_SQL = f"""
WITH {_STANDIN_CTES}
SELECT id, coalesce(highway, pred) AS highway, highway IS NULL AS imputed FROM standin
"""

CLASSIFICATION_REPORT_STANDIN_SQL = f"""
WITH {_STANDIN_CTES},
scored AS (SELECT highway AS t, pred AS p FROM standin WHERE highway IS NOT NULL),
classes AS (SELECT t AS c FROM scored UNION SELECT p FROM scored),
per AS (
  SELECT c, (SELECT count(*) FROM scored WHERE t = c AND p = c) AS tp,
         (SELECT count(*) FROM scored WHERE p = c) AS predicted,
         (SELECT count(*) FROM scored WHERE t = c) AS support
  FROM classes),
scores AS (
  SELECT CAST(c AS VARCHAR) AS label,
         CASE WHEN predicted = 0 THEN 0.0 ELSE tp / predicted END AS precision,
         CASE WHEN support = 0 THEN 0.0 ELSE tp / support END AS recall, support
  FROM per),
rows AS (
  SELECT label, precision, recall,
         CASE WHEN precision + recall = 0 THEN 0.0
              ELSE 2 * precision * recall / (precision + recall) END AS f1, support
  FROM scores)
SELECT label, precision, recall, f1, support FROM rows
UNION ALL
SELECT 'macro avg', avg(precision), avg(recall), avg(f1), sum(support) FROM rows
UNION ALL
SELECT 'weighted avg', sum(precision * support) / sum(support),
       sum(recall * support) / sum(support), sum(f1 * support) / sum(support), sum(support)
FROM rows
"""


def _z(col: str) -> str:
    return (f"CASE WHEN (SELECT stddev_pop({col}) FROM lab) = 0 "
            f"THEN {col} - (SELECT avg({col}) FROM lab) "
            f"ELSE ({col} - (SELECT avg({col}) FROM lab)) / (SELECT stddev_pop({col}) FROM lab) "
            f"END AS z_{col}")


_ROAD_NUMBERS = ["lanes", "length", "maxspeed", "s_lon", "s_lat", "m_lon", "m_lat", "e_lon",
                 "e_lat"]

STANDARDIZE_ROAD_NUMBERS_SQL = f"""
WITH lab AS (SELECT * FROM roads WHERE highway IS NOT NULL)
SELECT id, {", ".join(_z(c) for c in _ROAD_NUMBERS)} FROM roads
"""

# Nearest road bounding box: a coarse grid settles most points, the rest meet every box.
_BOX_CELL = 0.004
NEAREST_ROAD_BBOX_SQL = f"""
WITH hist AS (
  SELECT point_id, {_WLON} AS px, {_WLAT} AS py FROM {_valid("traj_points")}),
{ROAD_SEGMENTS_CTE},
boxes AS (SELECT road_id, min(least(x1, x2)) AS x0, min(least(y1, y2)) AS y0,
                 max(greatest(x1, x2)) AS x1, max(greatest(y1, y2)) AS y1
          FROM road_segments GROUP BY road_id),
box_cells AS (
  SELECT *, unnest(generate_series(CAST(floor(y0/{_BOX_CELL}) AS BIGINT) - 1,
                                   CAST(floor(y1/{_BOX_CELL}) AS BIGINT) + 1)) AS cy
  FROM (SELECT *, unnest(generate_series(CAST(floor(x0/{_BOX_CELL}) AS BIGINT) - 1,
                                         CAST(floor(x1/{_BOX_CELL}) AS BIGINT) + 1)) AS cx
        FROM boxes)),
cand AS (
  SELECT p.point_id,
         min(struct_pack(d2 := greatest(b.x0 - p.px, 0.0, p.px - b.x1) ^ 2
                              + greatest(b.y0 - p.py, 0.0, p.py - b.y1) ^ 2,
                         road_id := b.road_id)) AS best
  FROM hist p JOIN box_cells b ON b.cx = CAST(floor(p.px/{_BOX_CELL}) AS BIGINT)
                              AND b.cy = CAST(floor(p.py/{_BOX_CELL}) AS BIGINT)
  GROUP BY p.point_id),
settled AS (SELECT * FROM cand WHERE best.d2 < {0.99 * _BOX_CELL} ^ 2),
rest AS (
  SELECT p.point_id,
         min(struct_pack(d2 := greatest(b.x0 - p.px, 0.0, p.px - b.x1) ^ 2
                              + greatest(b.y0 - p.py, 0.0, p.py - b.y1) ^ 2,
                         road_id := b.road_id)) AS best
  FROM (SELECT * FROM hist WHERE point_id NOT IN (SELECT point_id FROM settled)) p, boxes b
  GROUP BY p.point_id)
SELECT point_id, best.road_id AS matched_road_id, sqrt(best.d2) AS box_distance
FROM (SELECT * FROM settled UNION ALL SELECT * FROM rest)
"""

MAP_MATCH_JUMP_REQUESTS_SQL = f"""
WITH known AS (
  SELECT point_id, trajectory_id, {_WLON} AS px, {_WLAT} AS py
  FROM (SELECT *, max(point_id) OVER (PARTITION BY trajectory_id) AS last_id
        FROM ({_parsed("jump_tasks")}))
  WHERE lon IS NOT NULL AND point_id < last_id),
{ROAD_SEGMENTS_CTE},
{nearest_segment_ctes("known", "jm")}
SELECT k.point_id, k.trajectory_id, k.px AS lon, k.py AS lat, b.road_id AS matched_road_id,
       b.qx AS snap_lon, b.qy AS snap_lat
FROM known k JOIN jm_best b USING (point_id)
"""


# The streaming jobs' final tables equal these batch results, whatever the batches were.
STREAM_ROAD_TRAFFIC_WINDOWS_SQL = f"""
WITH {history_matches_ctes()}
SELECT m.road_id, time_bucket(INTERVAL 15 MINUTES, h.ts) AS window_start, count(*) AS n_points,
       count(DISTINCT h.trajectory_id) AS n_trajectories
FROM hist h JOIN matches m USING (point_id) WHERE h.ts IS NOT NULL
GROUP BY m.road_id, time_bucket(INTERVAL 15 MINUTES, h.ts)
"""

STREAM_VEHICLE_SESSIONS_SQL = f"""
WITH fixes AS (SELECT point_id, trajectory_id, entity_id, ts FROM ({_parsed("traj_points")})
               WHERE ts IS NOT NULL),
starts AS (
  SELECT *, CASE WHEN lag(ts) OVER w IS NULL
                   OR epoch_us(ts) - epoch_us(lag(ts) OVER w) > 600000000 THEN 1 ELSE 0 END
              AS is_start
  FROM fixes WINDOW w AS (PARTITION BY entity_id ORDER BY ts, point_id)),
numbered AS (
  SELECT *, sum(is_start) OVER (PARTITION BY entity_id ORDER BY ts, point_id
                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session_no
  FROM starts)
SELECT entity_id, min(ts) AS session_start, max(ts) AS session_end, count(*) AS n_points,
       count(DISTINCT trajectory_id) AS n_trajectories
FROM numbered GROUP BY entity_id, session_no
"""


def _road_distances(points: str, segments: str) -> str:
    """Rows ``point_id, road_id, d2``: squared distance from points to whole roads."""
    return f"""SELECT point_id, road_id, min(d2) AS d2 FROM ({_segment_d2(points, segments)})
  GROUP BY point_id, road_id"""


MATCHING_CONFIDENCE_SQL = f"""
WITH {history_matches_ctes()},
near AS (
  SELECT *, row_number() OVER (PARTITION BY point_id ORDER BY d2, road_id) AS place
  FROM ({_road_distances("hist", f" JOIN hm_cells s"
                                 f" ON s.cx = CAST(floor(p.px/{_ORACLE_CELL}) AS BIGINT)"
                                 f" AND s.cy = CAST(floor(p.py/{_ORACLE_CELL}) AS BIGINT)")})),
settled AS (SELECT * FROM near WHERE point_id IN (
  SELECT point_id FROM near WHERE place = 2 AND d2 < {0.99 * _ORACLE_CELL}*{0.99 * _ORACLE_CELL})),
unsettled AS (SELECT * FROM hist WHERE point_id NOT IN (SELECT point_id FROM settled)),
placed AS (
  SELECT * FROM settled UNION ALL
  SELECT *, row_number() OVER (PARTITION BY point_id ORDER BY d2, road_id)
  FROM ({_road_distances("unsettled", ", road_segments s")}))
SELECT point_id, min(CASE WHEN place = 1 THEN road_id END) AS matched_road_id,
       round(sqrt(min(CASE WHEN place = 1 THEN d2 END)), 6) AS distance,
       round(sqrt(min(CASE WHEN place = 2 THEN d2 END)), 6) AS second_distance,
       round(sqrt(min(CASE WHEN place = 2 THEN d2 END)), 6)
         - round(sqrt(min(CASE WHEN place = 1 THEN d2 END)), 6) AS gap
FROM placed WHERE place <= 2 GROUP BY point_id
"""

# Compares every two trips that share a road.
SIMILAR_TRIPS_SQL = f"""
WITH {history_matches_ctes()},
used AS (SELECT DISTINCT h.trajectory_id AS trip, m.road_id FROM hist h JOIN matches m USING (point_id)),
sizes AS (SELECT trip, count(*) AS n FROM used GROUP BY trip),
pairs AS (
  SELECT x.trip AS a, y.trip AS b, count(*) AS n_shared
  FROM used x JOIN used y ON x.road_id = y.road_id AND x.trip <> y.trip GROUP BY x.trip, y.trip),
ranked AS (
  SELECT a, b, n_shared, n_shared / (i.n + j.n - n_shared) AS similarity,
         row_number() OVER (PARTITION BY a ORDER BY n_shared / (i.n + j.n - n_shared) DESC, b) AS place
  FROM pairs JOIN sizes i ON i.trip = a JOIN sizes j ON j.trip = b)
SELECT s.trip AS trajectory_id, r.b AS similar_trajectory_id, coalesce(r.n_shared, 0) AS n_shared,
       coalesce(r.similarity, 0.0) AS similarity
FROM sizes s LEFT JOIN ranked r ON r.a = s.trip AND r.place = 1
"""

ROAD_HOURLY_SPEED_PROFILE_SQL = f"""
WITH {history_matches_ctes()},
legs AS (
  SELECT point_id, ts, lag(ts) OVER w AS before, sqrt((lon - lag(lon) OVER w) ** 2
                                                      + (lat - lag(lat) OVER w) ** 2) AS distance
  FROM hist WHERE ts IS NOT NULL WINDOW w AS (PARTITION BY trajectory_id ORDER BY ts, point_id)),
speeds AS (
  SELECT road_id, CAST((isodow(ts) - 1) * 24 + hour(ts) AS INTEGER) AS hour_of_week,
         CASE WHEN ts = before THEN 0.0
              ELSE distance / ((epoch_us(ts) - epoch_us(before)) / 60000000.0) END AS speed
  FROM legs JOIN matches USING (point_id) WHERE before IS NOT NULL)
SELECT road_id, hour_of_week, count(*) AS n_legs, avg(speed) AS mean_speed,
       quantile_cont(speed, 0.15) AS p15, quantile_cont(speed, 0.5) AS p50,
       quantile_cont(speed, 0.85) AS p85
FROM speeds GROUP BY road_id, hour_of_week
"""

# The result when the whole feed arrives as one batch.
STREAM_LATE_FIX_REPORT_SQL = f"""
SELECT point_id, trajectory_id, ts AS time, (epoch_us(latest) - epoch_us(ts)) / 1e6 AS delay_s,
       CAST(0 AS BIGINT) AS batch_id
FROM (SELECT *, max(ts) OVER (PARTITION BY trajectory_id ORDER BY point_id
                              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest
      FROM ({_parsed("traj_points")}) WHERE ts IS NOT NULL)
WHERE latest > ts
"""


def reference_queries() -> dict[str, str]:
    """Query name to reference SQL, for every query whose result the SQL states exactly."""
    return {
        "map_match_history": MAP_MATCH_HISTORY_SQL,
        "gcj_to_wgs84": GCJ_TO_WGS84_SQL,
        "normalize_time": NORMALIZE_TIME_SQL,
        "clean_lonlat": CLEAN_LONLAT_SQL,
        "order_points": ORDER_POINTS_SQL,
        "assign_dense_point_ids": ASSIGN_DENSE_POINT_IDS_SQL,
        "duplicate_timestamps": DUPLICATE_TIMESTAMPS_SQL,
        "dedup_timestamps": DEDUP_TIMESTAMPS_SQL,
        "exact_duplicate_rows": EXACT_DUPLICATE_ROWS_SQL,
        "coordinate_quality_report": COORDINATE_QUALITY_REPORT_SQL,
        "history_legs": HISTORY_LEGS_SQL,
        "fill_leg_gaps": FILL_LEG_GAPS_SQL,
        "trip_summary": TRIP_SUMMARY_SQL,
        "terminal_points": TERMINAL_POINTS_SQL,
        "filter_short_trajectories": FILTER_SHORT_TRAJECTORIES_SQL,
        "out_of_order_points": OUT_OF_ORDER_POINTS_SQL,
        "top_vehicles_by_points": TOP_VEHICLES_BY_POINTS_SQL,
        "vehicle_daily_distance": VEHICLE_DAILY_DISTANCE_SQL,
        "split_labelled_roads": SPLIT_LABELLED_ROADS_SQL,
        "road_traffic": ROAD_TRAFFIC_SQL,
        "road_transition_counts": ROAD_TRANSITION_COUNTS_SQL,
        "drop_terminal_points": DROP_TERMINAL_POINTS_SQL,
        "ingest_history_points": INGEST_HISTORY_POINTS_SQL,
        "max_prefix_length": MAX_PREFIX_LENGTH_SQL,
        "leg_travel_time": LEG_TRAVEL_TIME_SQL,
        "arrival_times_replay": ARRIVAL_TIMES_REPLAY_SQL,
        "matched_history_enriched": MATCHED_HISTORY_ENRICHED_SQL,
        "complete_speed_cases": COMPLETE_SPEED_CASES_SQL,
        "regression_errors_standin": REGRESSION_ERRORS_STANDIN_SQL,
        "road_class_hourly_speed": ROAD_CLASS_HOURLY_SPEED_SQL,
        "next_hop_stay_baseline": NEXT_HOP_STAY_BASELINE_SQL,
        "encode_road_labels": ENCODE_ROAD_LABELS_SQL,
        "prediction_accuracy_standin": PREDICTION_ACCURACY_STANDIN_SQL,
        "impute_road_class_standin": IMPUTE_ROAD_CLASS_STANDIN_SQL,
        "classification_report_standin": CLASSIFICATION_REPORT_STANDIN_SQL,
        "standardize_road_numbers": STANDARDIZE_ROAD_NUMBERS_SQL,
        "nearest_road_bbox": NEAREST_ROAD_BBOX_SQL,
        "map_match_jump_requests": MAP_MATCH_JUMP_REQUESTS_SQL,
        "stream_map_match_history": MAP_MATCH_HISTORY_SQL,
        "merge_point_batches": INGEST_HISTORY_POINTS_SQL,
        "stream_road_traffic_windows": STREAM_ROAD_TRAFFIC_WINDOWS_SQL,
        "stream_vehicle_sessions": STREAM_VEHICLE_SESSIONS_SQL,
        "matching_confidence": MATCHING_CONFIDENCE_SQL,
        "similar_trips": SIMILAR_TRIPS_SQL,
        "road_hourly_speed_profile": ROAD_HOURLY_SPEED_PROFILE_SQL,
        "stream_late_fix_report": STREAM_LATE_FIX_REPORT_SQL,
    }
