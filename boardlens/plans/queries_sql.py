"""Expected results of :mod:`boardlens.plans.queries` as DuckDB SQL.

Each constant computes the same rows as the query of the same name, over the
raw tables registered as views (``board_events``, ``stations``,
``landing_files``, ``run_requests``).  The SQL is written independently of the
Spark plans (islands by row-number differences, as-of lookups with
``arg_max ... FILTER``) so that a comparison checks the semantics, not the
code.  The approximate queries have no entry.
"""

from __future__ import annotations

KEY = "station, board, train_no, scheduled_s"
ZONE = "Europe/Paris"
MARGIN = 600

_BASE = f"""
raw AS (
  SELECT landing_file,
         substr(landing_file, strpos(landing_file, '/') + 1, 3) AS board,
         coalesce(station, '') AS station, coalesce(updated_s, '') AS updated_s,
         coalesce(slot, '') AS slot, coalesce(endpoint, '') AS endpoint,
         coalesce(train_no, '') AS train_no, coalesce(train_type, '') AS train_type,
         coalesce(pictogram, '') AS pictogram, coalesce(platform_attr, '') AS platform_attr,
         coalesce(platform, '') AS platform, coalesce(scheduled_s, '') AS scheduled_s,
         coalesce(status, '') AS status, coalesce(delay_text, '') AS delay_text
  FROM board_events
),
checked AS (
  SELECT *,
    regexp_full_match(updated_s, '-?[0-9]+') AND TRY_CAST(updated_s AS BIGINT) IS NOT NULL AS ok_updated_s,
    regexp_full_match(scheduled_s, '-?[0-9]+') AND TRY_CAST(scheduled_s AS BIGINT) IS NOT NULL AS ok_scheduled_s,
    regexp_full_match(station, '[A-Z]{{3}}') AS ok_station,
    regexp_full_match(slot, '[0-2]?[0-9]') AS ok_slot,
    regexp_full_match(train_type, '[A-Z]*') AS ok_train_type,
    platform_attr IN ('', 'I') AS ok_platform_attr,
    status IN ('', 'IND', 'SUP', 'ARR', ' ') AS ok_status,
    delay_text IN ('', ' ') OR regexp_full_match(delay_text, '[0-9]{{2}}|[0-9]{{4}}') AS ok_delay_text
  FROM raw
),
valid AS (
  SELECT landing_file, board, station, TRY_CAST(updated_s AS BIGINT) AS updated_s, slot, endpoint,
         train_no, train_type, pictogram, platform_attr, platform,
         TRY_CAST(scheduled_s AS BIGINT) AS scheduled_s, status, delay_text
  FROM checked
  WHERE ok_updated_s AND ok_scheduled_s AND ok_station AND ok_slot AND ok_train_type
    AND ok_platform_attr AND ok_status AND ok_delay_text
),
ev AS (
  SELECT DISTINCT board, station, updated_s, slot, endpoint, train_no, train_type, pictogram,
         platform_attr, platform, scheduled_s, status, delay_text
  FROM valid
),
rk AS (
  SELECT *,
    row_number() OVER (PARTITION BY {KEY} ORDER BY updated_s, platform, delay_text, status,
                       platform_attr, slot, endpoint, train_type, pictogram) AS rn,
    delay_text NOT IN ('', '0', ' ') AS delayed
  FROM ev
),
gate AS (
  SELECT {KEY},
    coalesce(arg_max(delayed, rn) FILTER (WHERE updated_s <= scheduled_s), false) AS gate_open,
    arg_max(TRY_CAST(delay_text AS BIGINT), rn) FILTER (WHERE delayed) AS last_min
  FROM rk GROUP BY ALL
),
cd AS (
  SELECT {KEY}, gate_open,
         CAST(CASE WHEN gate_open THEN 60 * coalesce(last_min, 0) ELSE 0 END AS BIGINT) AS delay_s
  FROM gate
),
rk2 AS (
  SELECT rk.*, cd.gate_open, cd.delay_s, rk.scheduled_s + cd.delay_s + {MARGIN} AS cutoff_s
  FROM rk JOIN cd USING ({KEY})
),
fin AS (
  SELECT {KEY}, arg_max(platform, rn) AS p_last
  FROM rk2 WHERE updated_s < cutoff_s GROUP BY ALL
),
fs1 AS (
  SELECT r.station, r.board, r.train_no, r.scheduled_s,
         coalesce(max(r.rn) FILTER (WHERE r.updated_s < r.cutoff_s AND r.platform <> f.p_last), 0) AS lastdiff
  FROM rk2 r JOIN fin f USING ({KEY}) GROUP BY ALL
),
fs AS (
  SELECT r.station, r.board, r.train_no, r.scheduled_s,
         min(r.updated_s) FILTER (WHERE r.updated_s < r.cutoff_s AND r.rn > s.lastdiff) AS first_shown_s
  FROM rk2 r JOIN fs1 s USING ({KEY}) GROUP BY ALL
),
dl AS (
  SELECT {KEY}, arg_max(delay_text, rn) AS d_last FROM rk2 WHERE delayed GROUP BY ALL
),
dl1 AS (
  SELECT r.station, r.board, r.train_no, r.scheduled_s,
         coalesce(max(r.rn) FILTER (WHERE r.delayed AND r.delay_text <> d.d_last), 0) AS lastdiff
  FROM rk2 r JOIN dl d USING ({KEY}) GROUP BY ALL
),
dfs AS (
  SELECT r.station, r.board, r.train_no, r.scheduled_s,
         min(r.updated_s) FILTER (WHERE r.delayed AND r.rn > s.lastdiff) AS delay_run_start
  FROM rk2 r JOIN dl1 s USING ({KEY}) GROUP BY ALL
),
ne AS (
  SELECT {KEY}, rn, platform, platform_attr,
         row_number() OVER (PARTITION BY {KEY} ORDER BY rn)
           - row_number() OVER (PARTITION BY {KEY}, platform ORDER BY rn) AS grp
  FROM rk2 WHERE updated_s < cutoff_s AND platform <> ''
),
isl AS (
  SELECT {KEY}, platform, grp, min(rn) AS first_rn, count(*) AS n_events,
         count(*) FILTER (WHERE platform_attr <> 'I') AS n_visible
  FROM ne GROUP BY ALL
),
runs AS (
  SELECT {KEY},
         CAST(row_number() OVER (PARTITION BY {KEY} ORDER BY first_rn) AS INTEGER) AS run_no,
         platform, CAST(n_events AS BIGINT) AS n_events, CAST(n_visible AS BIGINT) AS n_visible
  FROM isl
),
chg AS (
  SELECT a.station, a.board, a.train_no, a.scheduled_s, a.run_no AS change_no,
         a.platform AS from_platform, b.platform AS to_platform, b.n_visible > 0 AS shown,
         a.platform || '-' || b.platform || CASE WHEN b.n_visible > 0 THEN '-Affiche' ELSE '-Non_Affiche' END AS label
  FROM runs a JOIN runs b
    ON a.station = b.station AND a.board = b.board AND a.train_no = b.train_no
   AND a.scheduled_s = b.scheduled_s AND b.run_no = a.run_no + 1
  WHERE a.run_no <= 4
),
agg AS (
  SELECT {KEY},
    bool_or(status = 'IND') AS has_ind, bool_or(status = 'SUP') AS has_sup,
    bool_or(platform <> '') AS has_platform, bool_or(updated_s <= cutoff_s) AS any_in_time,
    arg_max(platform, rn) FILTER (WHERE updated_s <= scheduled_s + {MARGIN}) AS dep_platform,
    min(updated_s) FILTER (WHERE status NOT IN ('', 'ARR')) AS status_first_shown_s,
    arg_max(platform, rn) FILTER (WHERE platform <> '') AS last_platform,
    max(updated_s) FILTER (WHERE platform <> '') AS last_platform_t,
    arg_min(endpoint, rn) AS endpoint, arg_min(train_type, rn) AS train_type,
    arg_min(status, rn) AS first_status
  FROM rk2 GROUP BY ALL
),
kp0 AS (
  SELECT a.*, cd.gate_open, cd.delay_s, fs.first_shown_s,
    CASE WHEN cd.gate_open THEN dfs.delay_run_start END AS delay_first_shown_s,
    CASE WHEN a.has_ind THEN 'IND' WHEN a.has_sup THEN 'SUP' END AS train_status
  FROM agg a JOIN cd USING ({KEY})
  LEFT JOIN fs USING ({KEY}) LEFT JOIN dfs USING ({KEY})
),
kp1 AS (
  SELECT *,
    CASE
      WHEN has_platform AND any_in_time AND train_status IS DISTINCT FROM 'SUP'
           AND coalesce(dep_platform, '') = '' THEN 'PasDeVoieAuMomentDepart'
      WHEN has_platform AND any_in_time AND train_status IS DISTINCT FROM 'SUP' THEN 'ValidCycle'
      WHEN train_status = 'SUP' THEN 'train avec état SUP'
      WHEN train_status = 'IND' THEN 'train avec état IND'
      WHEN NOT has_platform THEN 'VoieManquante'
      ELSE 'EventApresDepart'
    END AS reason0
  FROM kp0
),
kpis AS (
  SELECT k.station, k.board, k.train_no, k.scheduled_s,
    k.station || k.board || k.train_no || CAST(k.scheduled_s AS VARCHAR) AS cycle_id,
    k.endpoint, k.train_type, k.first_status, k.train_status, k.first_shown_s,
    k.scheduled_s - k.first_shown_s AS lead_scheduled_s,
    k.delay_s, k.gate_open,
    k.scheduled_s + k.delay_s - k.first_shown_s AS lead_actual_s,
    k.delay_first_shown_s,
    k.scheduled_s + k.delay_s - k.delay_first_shown_s AS delay_notice_s,
    k.status_first_shown_s,
    k.scheduled_s - k.status_first_shown_s AS status_notice_s,
    k.last_platform,
    c1.label AS change_1, c2.label AS change_2, c3.label AS change_3, c4.label AS change_4,
    c1.from_platform AS from_1, c1.to_platform AS to_1, c1.shown AS shown_1,
    c2.from_platform AS from_2, c2.to_platform AS to_2, c2.shown AS shown_2,
    c3.from_platform AS from_3, c3.to_platform AS to_3, c3.shown AS shown_3,
    c4.from_platform AS from_4, c4.to_platform AS to_4, c4.shown AS shown_4,
    CASE WHEN k.train_status IS DISTINCT FROM 'SUP' THEN k.last_platform_t END AS last_shown_s,
    CASE WHEN k.reason0 IN ('ValidCycle', 'train avec état SUP', 'train avec état IND')
              AND k.first_shown_s IS NULL THEN false
         ELSE k.reason0 IN ('ValidCycle', 'train avec état SUP', 'train avec état IND') END AS is_valid,
    CASE WHEN k.reason0 IN ('ValidCycle', 'train avec état SUP', 'train avec état IND')
              AND k.first_shown_s IS NULL THEN 'pasPremierAffichage'
         ELSE k.reason0 END AS reason,
    CAST(1711666800 AS BIGINT) AS process_s
  FROM kp1 k
  LEFT JOIN chg c1 ON c1.station = k.station AND c1.board = k.board AND c1.train_no = k.train_no AND c1.scheduled_s = k.scheduled_s AND c1.change_no = 1
  LEFT JOIN chg c2 ON c2.station = k.station AND c2.board = k.board AND c2.train_no = k.train_no AND c2.scheduled_s = k.scheduled_s AND c2.change_no = 2
  LEFT JOIN chg c3 ON c3.station = k.station AND c3.board = k.board AND c3.train_no = k.train_no AND c3.scheduled_s = k.scheduled_s AND c3.change_no = 3
  LEFT JOIN chg c4 ON c4.station = k.station AND c4.board = k.board AND c4.train_no = k.train_no AND c4.scheduled_s = k.scheduled_s AND c4.change_no = 4
),
stclean AS (
  SELECT DISTINCT station_ref, station_name, platform_count, segment, uic_code, station_unit, tvs,
    postal_code, municipality, municipality_dept, department, admin_region, agency, rail_region,
    service_level,
    CASE WHEN regexp_full_match(longitude, '-?[0-9]+(\\.[0-9]+)?') THEN TRY_CAST(longitude AS FLOAT) END AS longitude,
    CASE WHEN regexp_full_match(latitude, '-?[0-9]+(\\.[0-9]+)?') THEN TRY_CAST(latitude AS FLOAT) END AS latitude,
    valid_until
  FROM (
    SELECT DISTINCT coalesce(station_ref, '') AS station_ref, coalesce(station_name, '') AS station_name,
      coalesce(platform_count, '') AS platform_count, coalesce(segment, '') AS segment,
      coalesce(uic_code, '') AS uic_code, coalesce(station_unit, '') AS station_unit,
      coalesce(tvs, '') AS tvs, coalesce(postal_code, '') AS postal_code,
      coalesce(municipality, '') AS municipality, coalesce(municipality_dept, '') AS municipality_dept,
      coalesce(department, '') AS department, coalesce(admin_region, '') AS admin_region,
      coalesce(agency, '') AS agency, coalesce(rail_region, '') AS rail_region,
      coalesce(service_level, '') AS service_level, coalesce(longitude, '') AS longitude,
      coalesce(latitude, '') AS latitude, coalesce(valid_until, '') AS valid_until
    FROM stations
  ) s
  WHERE tvs <> ''
)
"""


def _q(body: str) -> str:
    return "WITH " + _BASE + body


def _local(col: str) -> str:
    return f"timezone('{ZONE}', to_timestamp({col}))"


def _iso(col: str) -> str:
    lt = _local(col)
    off = f"(CAST(epoch({lt}) AS BIGINT) - {col})"
    return (f"CASE WHEN {col} IS NULL THEN '' ELSE strftime({lt}, '%Y-%m-%dT%H:%M:%S.000') || "
            f"CASE WHEN {off} < 0 THEN '-' ELSE '+' END || printf('%02d:%02d', abs({off}) // 3600, abs({off}) % 3600 // 60) END")


def _m(col: str) -> str:
    return f"({col} // 60 + CASE WHEN {col} >= 0 AND {col} % 60 > 30 THEN 1 ELSE 0 END)"


def _dur(col: str) -> str:
    return (f"CASE WHEN {col} IS NULL THEN NULL ELSE CASE WHEN {col} < 0 THEN '-' ELSE '' END || "
            f"printf('%02d:%02d:%02d', abs({col}) // 3600, abs({col}) % 3600 // 60, abs({col}) % 60) END")


def _lead_label(col: str) -> str:
    return (f"CASE WHEN {col} > 0 THEN 'H-' || CAST({_m(col)} AS VARCHAR) "
            f"WHEN {col} IS NOT NULL THEN 'H+' || CAST({_m('abs(' + col + ')')} AS VARCHAR) END")


def _notice_label(col: str) -> str:
    return (f"CASE WHEN {col} IS NULL OR {col} = 0 THEN '' WHEN {col} < 0 THEN 'H+' || CAST({_m('abs(' + col + ')')} AS VARCHAR) "
            f"ELSE 'H-' || CAST({_m(col)} AS VARCHAR) END")


def _bucket(col: str, second: bool = False) -> str:
    m = _m(col)
    five_ten = "[05-10]" if second else "[5-10]"
    return (f"CASE WHEN {col} IS NULL THEN NULL WHEN {m} < 0 THEN 'Voie affichée après ARR/DEP' "
            f"WHEN {m} <= 5 THEN '[0-5]' WHEN {m} <= 10 THEN '{five_ten}' WHEN {m} <= 20 THEN '[10-20]' "
            f"WHEN {m} <= 30 THEN '[20-30]' WHEN {m} <= 40 THEN '[30-40]' WHEN {m} <= 50 THEN '[40-50]' "
            f"WHEN {m} <= 60 THEN '[50-60]' WHEN {m} <= 120 THEN '[60-120]' ELSE 'Plus de 120 mn' END")


def _target(col: str, k: int) -> str:
    return f"CAST(coalesce({_m(col)} >= {k - 1}, false) AS INTEGER)"


def _day(col: str) -> str:
    return f"strftime({_local(col)}, '%Y-%m-%d')"


_K = "station, board, train_no, scheduled_s"

CAST_EVENT_TIMES_SQL = _q("""
SELECT landing_file, board, station, TRY_CAST(updated_s AS BIGINT) AS updated_s, slot, endpoint, train_no,
       train_type, pictogram, platform_attr, platform, TRY_CAST(scheduled_s AS BIGINT) AS scheduled_s,
       status, delay_text
FROM checked WHERE ok_updated_s AND ok_scheduled_s
""")

VALIDATE_FIELDS_SQL = _q("SELECT * FROM valid")

FIELD_REJECTS_SQL = _q("""
SELECT landing_file, board, station, updated_s, slot, endpoint, train_no, train_type, pictogram,
       platform_attr, platform, scheduled_s, status, delay_text,
       list_filter([CASE WHEN NOT ok_updated_s THEN 'updated_s' END,
                    CASE WHEN NOT ok_scheduled_s THEN 'scheduled_s' END,
                    CASE WHEN NOT ok_station THEN 'station' END,
                    CASE WHEN NOT ok_slot THEN 'slot' END,
                    CASE WHEN NOT ok_train_type THEN 'train_type' END,
                    CASE WHEN NOT ok_platform_attr THEN 'platform_attr' END,
                    CASE WHEN NOT ok_status THEN 'status' END,
                    CASE WHEN NOT ok_delay_text THEN 'delay_text' END], lambda x: x IS NOT NULL) AS failed
FROM checked
WHERE NOT (ok_updated_s AND ok_scheduled_s AND ok_station AND ok_slot AND ok_train_type
           AND ok_platform_attr AND ok_status AND ok_delay_text)
""")

DEDUP_EVENTS_SQL = _q("SELECT * FROM ev")

OVERNIGHT_FILTER_SQL = _q(f"""
SELECT * FROM valid
WHERE hour({_local('updated_s')}) < 18 OR hour({_local('scheduled_s')}) > 12
""")

OVERNIGHT_SHIFT_SQL = _q(f"""
SELECT landing_file, board, station,
       CASE WHEN hour({_local('updated_s')}) > 18 AND hour({_local('scheduled_s')}) < 12
            THEN updated_s - 86400 ELSE updated_s END AS updated_s,
       slot, endpoint, train_no, train_type, pictogram, platform_attr, platform, scheduled_s, status, delay_text,
       hour({_local('updated_s')}) > 18 AND hour({_local('scheduled_s')}) < 12 AS shifted
FROM valid
""")

CYCLE_KEY_SQL = _q(f"""
SELECT DISTINCT {_K}, station || board || train_no || CAST(scheduled_s AS VARCHAR) AS cycle_id FROM ev
""")

CYCLE_INDEX_SQL = _q(f"""
SELECT {_K}, station || board || train_no || CAST(scheduled_s AS VARCHAR) AS cycle_id,
       arg_max(delay_text, rn) AS delay_text
FROM rk GROUP BY ALL
""")

FINISHED_CYCLES_SQL = _q(f"""
, idx AS (
  SELECT {_K}, station || board || train_no || CAST(scheduled_s AS VARCHAR) AS cycle_id,
         arg_max(delay_text, rn) AS delay_text
  FROM rk GROUP BY ALL
), idx2 AS (
  SELECT *, CAST(CASE WHEN regexp_full_match(delay_text, '[0-9]{{2}}|[0-9]{{4}}')
                      THEN 60 * CAST(delay_text AS BIGINT) ELSE 0 END AS BIGINT) AS d
  FROM idx
)
SELECT * FROM idx2 WHERE scheduled_s + d > 1711782000 AND scheduled_s < 1711785600
""".replace("{{", "{").replace("}}", "}"))

_PER_CYCLE = {
    "cycle_delay": "gate_open, delay_s",
    "platform_first_shown": "first_shown_s",
    "lead_scheduled": "lead_scheduled_s AS lead_s",
    "lead_actual": "lead_actual_s AS lead_s",
    "delay_first_shown": "delay_first_shown_s",
    "delay_notice": "delay_notice_s AS notice_s",
    "train_status": "train_status",
    "status_first_shown": "status_first_shown_s",
    "status_notice": "status_notice_s AS notice_s",
    "last_platform": "last_platform",
    "platform_last_shown": "last_shown_s",
    "cycle_verdict": "is_valid, reason",
    "round_minutes": f"lead_scheduled_s AS s, {_m('lead_scheduled_s')} AS minutes",
    "format_duration": (f"lead_scheduled_s AS s, {_dur('lead_scheduled_s')} AS duration, "
                        f"CASE WHEN lead_scheduled_s = 0 THEN '' ELSE {_dur('lead_scheduled_s')} END AS duration_or_empty"),
    "lead_label": f"{_lead_label('lead_scheduled_s')} AS label_scheduled, {_lead_label('lead_actual_s')} AS label_actual",
    "notice_label": (f"{_notice_label('delay_notice_s')} AS delay_notice_label, "
                     f"CAST(coalesce({_m('abs(delay_notice_s)')}, 0) AS INTEGER) AS delay_notice_minutes, "
                     f"{_notice_label('status_notice_s')} AS status_notice_label, "
                     f"CASE WHEN status_notice_s IS NULL OR status_notice_s = 0 THEN '' "
                     f"ELSE CAST({_m('status_notice_s')} AS VARCHAR) END AS status_notice_min"),
    "lead_bucket": f"{_bucket('lead_scheduled_s')} AS bucket, {_bucket('lead_actual_s', True)} AS bucket2",
    "display_targets": ", ".join(
        [f"{_target('lead_scheduled_s', k)} AS a_t{k}" for k in (15, 20, 30, 45)]
        + [f"{_target('lead_actual_s', k)} AS b_t{k}" for k in (15, 20, 30, 45)]),
    "delay_flags": "CAST(delay_s <> 0 AS INTEGER) AS delayed, CAST(delay_s // 60 AS INTEGER) AS delay_minutes",
    "local_timestamp": (f"{_iso('first_shown_s')} AS first_shown_text, {_iso('scheduled_s')} AS scheduled_text, "
                        f"{_iso('last_shown_s')} AS last_shown_text"),
    "calendar_parts": (f"strftime({_local('scheduled_s')}, '%Y') AS year, "
                       f"left(monthname({_local('scheduled_s')}), 3) AS month, "
                       f"CAST(dayofweek({_local('scheduled_s')}) + 1 AS INTEGER) AS weekday_no, "
                       f"left(dayname({_local('scheduled_s')}), 3) AS weekday"),
    "hour_slot": f"printf('%02d -> %02d', hour({_local('scheduled_s')}), hour({_local('scheduled_s')}) + 1) AS slot",
    "extract_date": (f"CASE WHEN last_shown_s IS NOT NULL THEN {_day('last_shown_s')} "
                     f"WHEN train_status IN ('SUP', 'IND') THEN {_day('scheduled_s')} ELSE '' END AS extract_date"),
    "change_labels": ", ".join(
        [f"coalesce(from_{n} || '=>' || to_{n}, '') AS platform_change_{n}" for n in range(1, 5)]
        + [f"CASE WHEN to_{n} IS NULL THEN '' WHEN shown_{n} THEN 'Affiche' ELSE 'Non_Affiche' END AS change_type_{n}"
           for n in range(1, 5)]),
    "change_summary": (
        "CAST((to_1 IS NOT NULL)::INT + (to_2 IS NOT NULL)::INT + (to_3 IS NOT NULL)::INT + (to_4 IS NOT NULL)::INT AS INTEGER) AS n_changes, "
        "CAST(coalesce(shown_1, false)::INT + coalesce(shown_2, false)::INT + coalesce(shown_3, false)::INT + coalesce(shown_4, false)::INT AS INTEGER) AS n_shown, "
        "CAST(coalesce(NOT shown_1, false)::INT + coalesce(NOT shown_2, false)::INT + coalesce(NOT shown_3, false)::INT + coalesce(NOT shown_4, false)::INT AS INTEGER) AS n_hidden, "
        "CASE WHEN coalesce(shown_1 OR shown_2 OR shown_3 OR shown_4, false) THEN 'Devoiement affiche' "
        "WHEN to_1 IS NOT NULL THEN 'Devoiement non affiche' ELSE '' END AS change_class"),
}

PER_CYCLE_SQL = {name: _q(f"SELECT {_K}, {cols} FROM kpis") for name, cols in _PER_CYCLE.items()}

CYCLE_KPIS_SQL = _q(f"""
SELECT {_K}, cycle_id, endpoint, train_type, train_status, first_shown_s, lead_scheduled_s, delay_s,
       lead_actual_s, delay_first_shown_s, delay_notice_s, status_first_shown_s, status_notice_s,
       last_platform, change_1, change_2, change_3, change_4, last_shown_s, is_valid, reason, process_s
FROM kpis
""")

CYCLE_REJECTS_SQL = _q("""
SELECT 'INV_' || cycle_id AS id, board, station, endpoint, train_no, train_type, scheduled_s,
       first_status AS train_status, reason, process_s
FROM kpis WHERE NOT is_valid
""")

PLATFORM_RUNS_SQL = _q("SELECT * FROM runs")

PLATFORM_CHANGES_SQL = _q("SELECT * FROM chg")

CLEAN_STATIONS_SQL = _q("SELECT * FROM stclean")

ENRICH_STATIONS_SQL = _q(f"""
SELECT DISTINCT k.station, k.board, k.train_no, k.scheduled_s, s.station_name, s.agency, s.segment,
       s.uic_code, s.longitude, s.latitude
FROM kpis k JOIN stclean s ON k.station = s.tvs
WHERE k.is_valid
""")

UNMATCHED_STATION_CODES_SQL = _q(f"""
SELECT station, CAST(count(*) AS BIGINT) AS n_lines,
       CAST(count(DISTINCT (board, train_no, scheduled_s)) AS BIGINT) AS n_cycles
FROM ev WHERE station NOT IN (SELECT tvs FROM stclean)
GROUP BY station
""")

AMBIGUOUS_STATION_CODES_SQL = _q("""
SELECT tvs, CAST(count(*) AS INTEGER) AS n_rows,
       list_sort(list_distinct(list(station_name))) AS names,
       list_sort(list_distinct(list(agency))) AS agencies
FROM stclean GROUP BY tvs HAVING count(*) >= 2
""")

STATION_DAY_QUALITY_SQL = _q(f"""
SELECT station, board, {_day('scheduled_s')} AS day,
       CAST(count(*) AS BIGINT) AS n_cycles,
       CAST(count(*) FILTER (WHERE is_valid) AS BIGINT) AS n_valid,
       CAST(count(*) FILTER (WHERE is_valid AND {_target('lead_scheduled_s', 20)} = 1) AS BIGINT) AS n_t20,
       CASE WHEN count(*) FILTER (WHERE is_valid) > 0
            THEN count(*) FILTER (WHERE is_valid AND {_target('lead_scheduled_s', 20)} = 1)
                 / count(*) FILTER (WHERE is_valid) END AS rate_t20,
       CAST(count(*) FILTER (WHERE is_valid AND delay_s <> 0) AS BIGINT) AS n_delayed,
       avg(lead_scheduled_s) FILTER (WHERE is_valid) AS mean_lead_s
FROM kpis GROUP BY ALL
""")

SLOT_PROFILE_SQL = _q(f"""
SELECT board, left(dayname({_local('scheduled_s')}), 3) AS weekday,
       printf('%02d -> %02d', hour({_local('scheduled_s')}), hour({_local('scheduled_s')}) + 1) AS slot,
       CAST(count(*) AS BIGINT) AS n_valid,
       {", ".join(f"CAST(sum({_target('lead_scheduled_s', k)}) AS BIGINT) AS n_t{k}" for k in (15, 20, 30, 45))},
       sum({_target('lead_scheduled_s', 20)}) / count(*) AS rate_t20
FROM kpis WHERE is_valid GROUP BY ALL
""")

REJECT_REASON_COUNTS_SQL = _q("""
SELECT station, board, is_valid, reason, CAST(count(*) AS BIGINT) AS n_cycles FROM kpis GROUP BY ALL
""")

FIELD_REJECT_COUNTS_SQL = (
    "SELECT landing_file, rule, CAST(count(*) AS BIGINT) AS n_lines FROM ("
    "SELECT landing_file, unnest(failed) AS rule FROM (" + FIELD_REJECTS_SQL + ")) GROUP BY ALL"
)

PLATFORM_CHANGE_PAIRS_SQL = _q("""
SELECT station, board, from_platform, to_platform, CAST(count(*) AS BIGINT) AS n_changes,
       CAST(count(*) FILTER (WHERE shown) AS BIGINT) AS n_shown
FROM chg GROUP BY ALL
""")

FLAPPING_CYCLES_SQL = _q(f"""
SELECT {_K}, CAST(count(*) AS INTEGER) AS n_runs, CAST(count(DISTINCT platform) AS INTEGER) AS n_platforms,
       CAST(count(*) - count(DISTINCT platform) AS INTEGER) AS returns
FROM runs GROUP BY ALL HAVING count(*) >= 5
""")

CYCLE_REFRESH_STATS_SQL = _q(f"""
SELECT {_K}, CAST(count(*) AS BIGINT) AS n_lines, min(updated_s) AS first_seen_s, max(updated_s) AS last_seen_s,
       max(updated_s) - min(updated_s) AS span_s, scheduled_s - min(updated_s) AS first_lead_s,
       CAST(count(DISTINCT platform) FILTER (WHERE platform <> '') AS INTEGER) AS n_platforms
FROM ev GROUP BY station, board, train_no, scheduled_s
""")

TOP_LATE_DISPLAY_STATIONS_SQL = _q(f"""
, per AS (
  SELECT station, CAST(count(*) FILTER (WHERE is_valid) AS BIGINT) AS n_valid,
         CAST(count(*) FILTER (WHERE is_valid AND {_target('lead_scheduled_s', 20)} = 0) AS BIGINT) AS n_miss
  FROM kpis GROUP BY station
), q AS (
  SELECT *, n_miss / n_valid AS miss_rate FROM per WHERE n_valid >= 20
), r AS (
  SELECT CAST(row_number() OVER (ORDER BY miss_rate DESC, station ASC) AS INTEGER) AS rank, * FROM q
), nm AS (SELECT tvs, min(station_name) AS station_name FROM stclean GROUP BY tvs)
SELECT r.rank, r.station, nm.station_name, r.n_valid, r.n_miss, r.miss_rate
FROM r LEFT JOIN nm ON nm.tvs = r.station WHERE r.rank <= 10
""")

TRAIN_RECURRENCE_SQL = _q(f"""
SELECT station, board, train_no, CAST(count(DISTINCT {_day('scheduled_s')}) AS INTEGER) AS n_days,
       CAST(count(*) AS BIGINT) AS n_cycles, CAST(count(*) FILTER (WHERE delay_s <> 0) AS BIGINT) AS n_delayed,
       max(delay_s) AS max_delay_s, CAST(count(*) FILTER (WHERE train_status = 'SUP') AS BIGINT) AS n_cancelled
FROM kpis GROUP BY ALL
""")

FILE_TIME_DRIFT_SQL = _q(f"""
, f AS (
  SELECT landing_file, updated_s,
         CAST(epoch(timezone('{ZONE}', strptime(substr(landing_file, 14, 11), '%Y%m%d_%H'))) AS BIGINT) AS s
  FROM valid WHERE regexp_full_match(landing_file, '[0-9]{{8}}/[A-Z]{{3}}-[0-9]{{8}}_[0-9]{{2}}\\.csv')
)
SELECT landing_file, CAST(count(*) AS BIGINT) AS n_lines,
       CAST(count(*) FILTER (WHERE updated_s < s) AS BIGINT) AS n_before,
       CAST(count(*) FILTER (WHERE updated_s >= s + 3600) AS BIGINT) AS n_after,
       max(s - updated_s) FILTER (WHERE updated_s < s) AS max_lag_s
FROM f GROUP BY landing_file
""".replace("{{", "{").replace("}}", "}"))

SINK_CLEAN_EVENTS_SQL = DEDUP_EVENTS_SQL

SINK_FIELD_REJECTS_SQL = (
    "SELECT landing_file, board, station, updated_s, slot, endpoint, train_no, train_type, pictogram, "
    "platform_attr, platform, scheduled_s, status, delay_text, array_to_string(failed, '|') AS reason FROM ("
    + FIELD_REJECTS_SQL + ")"
)

SINK_CYCLE_REJECTS_SQL = CYCLE_REJECTS_SQL

CYCLE_TIMELINE_SQL = _q(f"""
SELECT {_K},
       list(struct_pack(updated_s := updated_s, slot := slot, endpoint := endpoint, train_type := train_type,
                        pictogram := pictogram, platform_attr := platform_attr, platform := platform,
                        status := status, delay_text := delay_text) ORDER BY rn) AS events
FROM rk GROUP BY ALL
""")


def _wall(date8: str, hour: str = "0") -> str:
    return f"(strptime({date8}, '%Y%m%d') + to_hours(CAST({hour} AS BIGINT)))"


def _instant(naive: str) -> str:
    return f"CAST(epoch(timezone('{ZONE}', {naive})) AS BIGINT)"


def _exists(naive: str) -> str:
    return f"(timezone('{ZONE}', timezone('{ZONE}', {naive})) = {naive})"


_PERIOD_CTE = f"""
WITH p0 AS (
  SELECT landing_file, board, period, feed, landed_at,
    CASE WHEN feed = 'hourly' AND regexp_full_match(period, '[0-9]{{8}}_[0-9]{{2}}')
              AND try_strptime(substr(period, 1, 8), '%Y%m%d') IS NOT NULL
              AND CAST(substr(period, 10, 2) AS INTEGER) <= 23
         THEN {_wall("substr(period, 1, 8)", "substr(period, 10, 2)")} END AS hour_wall,
    CASE WHEN feed = 'daily' AND regexp_full_match(period, '[0-9]{{8}}')
              AND try_strptime(period, '%Y%m%d') IS NOT NULL
         THEN {_wall("period")} END AS day_wall
  FROM landing_files
), p1 AS (
  SELECT *,
    CASE WHEN hour_wall IS NOT NULL AND {_exists("hour_wall")} THEN true
         WHEN day_wall IS NOT NULL AND {_exists("day_wall")} THEN true ELSE false END AS valid
  FROM p0
), pk AS (
  SELECT landing_file, board, period, feed, landed_at, valid,
    CASE WHEN NOT valid THEN NULL WHEN feed = 'hourly' THEN {_instant("hour_wall")} ELSE {_instant("day_wall")} END AS start_s,
    CASE WHEN NOT valid THEN NULL WHEN feed = 'hourly' THEN {_instant("hour_wall")} + 3600
         ELSE {_instant("day_wall + INTERVAL 1 DAY")} END AS end_s,
    CASE WHEN valid THEN substr(period, 1, 8) END AS day_key,
    CASE WHEN valid THEN substr(period, 1, 6) END AS month_key,
    CASE WHEN valid AND feed = 'hourly' THEN substr(period, 10, 2) END AS hour_key
  FROM p1
)
"""

PERIOD_KEYS_SQL = _PERIOD_CTE + """
SELECT landing_file, period, feed, landed_at, valid, start_s, end_s, day_key, month_key, hour_key FROM pk
"""

LANDING_LATENESS_SQL = _PERIOD_CTE + """
SELECT landing_file, landed_at, CAST(floor(epoch(landed_at)) AS BIGINT) - end_s AS lag_s,
       CAST(row_number() OVER (PARTITION BY landing_file ORDER BY landed_at) AS INTEGER) AS delivery_no,
       CAST(floor(epoch(landed_at)) AS BIGINT) - end_s > 3600 AS late
FROM pk
"""

MISSING_HOUR_FILES_SQL = _PERIOD_CTE + f"""
, span AS (
  SELECT board, min(start_s) AS lo, max(start_s) AS hi FROM pk WHERE feed = 'hourly' AND valid GROUP BY board
), expected AS (
  SELECT DISTINCT board, strftime(timezone('{ZONE}', to_timestamp(s)), '%Y%m%d_%H') AS period
  FROM (SELECT board, unnest(generate_series(lo, hi, 3600)) AS s FROM span)
)
SELECT substr(e.period, 1, 8) || '/' || e.board || '-' || e.period || '.csv' AS landing_file, e.board, e.period
FROM expected e
WHERE NOT EXISTS (SELECT 1 FROM pk WHERE pk.feed = 'hourly' AND pk.valid AND pk.board = e.board AND pk.period = e.period)
"""

RUN_REQUEST_DISPATCH_SQL = f"""
WITH r AS (
  SELECT *,
    CASE WHEN arg_from IS NOT NULL AND regexp_full_match(arg_from, '[0-9]{{8}}_[0-9]{{2}}')
              AND try_strptime(substr(arg_from, 1, 8), '%Y%m%d') IS NOT NULL
              AND CAST(substr(arg_from, 10, 2) AS INTEGER) <= 23
         THEN {_wall("substr(arg_from, 1, 8)", "substr(arg_from, 10, 2)")} END AS a_hour,
    CASE WHEN arg_from IS NOT NULL AND regexp_full_match(arg_from, '[0-9]{{8}}')
              AND try_strptime(arg_from, '%Y%m%d') IS NOT NULL
         THEN {_wall("arg_from")} END AS a_day,
    CASE WHEN arg_to IS NOT NULL AND regexp_full_match(arg_to, '[0-9]{{8}}_[0-9]{{2}}')
              AND try_strptime(substr(arg_to, 1, 8), '%Y%m%d') IS NOT NULL
              AND CAST(substr(arg_to, 10, 2) AS INTEGER) <= 23
         THEN {_wall("substr(arg_to, 1, 8)", "substr(arg_to, 10, 2)")} END AS b_hour
  FROM run_requests
), v AS (
  SELECT *,
    a_hour IS NOT NULL AND {_exists("a_hour")} AS a_hour_ok,
    a_day IS NOT NULL AND {_exists("a_day")} AS a_day_ok,
    b_hour IS NOT NULL AND {_exists("b_hour")} AS b_hour_ok
  FROM r
), e AS (
  SELECT *,
    CASE
      WHEN job IS NULL OR job NOT IN ('hourly', 'backfill_day', 'backfill_range') THEN 'bad_job'
      WHEN (job = 'hourly' AND arg_from IS NOT NULL AND NOT a_hour_ok)
        OR (job = 'backfill_day' AND arg_from IS NOT NULL AND NOT a_day_ok)
        OR (job = 'backfill_range' AND ((arg_from IS NOT NULL AND NOT a_hour_ok) OR (arg_to IS NOT NULL AND NOT b_hour_ok)))
        THEN 'bad_period'
      WHEN (job = 'backfill_day' AND arg_from IS NULL) OR (job = 'backfill_range' AND (arg_from IS NULL OR arg_to IS NULL))
        THEN 'missing_argument'
      WHEN job IN ('hourly', 'backfill_day') AND arg_to IS NOT NULL THEN 'extra_argument'
      WHEN job = 'backfill_range' AND {_instant("b_hour")} < {_instant("a_hour")} THEN 'reversed_range'
      WHEN NOT list_bool_and(list_transform(string_split(sink, ','), lambda x: x IN ('hive', 'hdfs', 'fs', 'es')))
        THEN 'bad_sink'
    END AS error
  FROM v
), s AS (
  SELECT *,
    CASE WHEN job = 'hourly' AND arg_from IS NULL
           THEN CAST(floor(epoch(requested_at) / 3600) AS BIGINT) * 3600 - 3600
         WHEN job IN ('hourly', 'backfill_range') THEN {_instant("a_hour")}
         WHEN job = 'backfill_day' THEN {_instant("a_day")} END AS start_s,
    CASE WHEN job = 'hourly' AND arg_from IS NULL
           THEN CAST(floor(epoch(requested_at) / 3600) AS BIGINT) * 3600
         WHEN job = 'hourly' THEN {_instant("a_hour")} + 3600
         WHEN job = 'backfill_range' THEN {_instant("b_hour")} + 3600
         WHEN job = 'backfill_day' THEN {_instant("a_day + INTERVAL 1 DAY")} END AS end_s
  FROM e
)
SELECT request_id, job,
       CASE WHEN error IS NULL THEN to_timestamp(start_s) END AS period_start,
       CASE WHEN error IS NULL THEN to_timestamp(end_s) END AS period_end,
       sink, error IS NULL AS accepted, error
FROM s
"""


def _report_select() -> str:
    lead1, lead2 = "k.lead_scheduled_s", "k.lead_actual_s"
    n_ch = "((k.to_1 IS NOT NULL)::INT + (k.to_2 IS NOT NULL)::INT + (k.to_3 IS NOT NULL)::INT + (k.to_4 IS NOT NULL)::INT)"
    n_sh = ("(coalesce(k.shown_1, false)::INT + coalesce(k.shown_2, false)::INT + coalesce(k.shown_3, false)::INT"
            " + coalesce(k.shown_4, false)::INT)")
    lt = _local("k.scheduled_s")
    cols = [
        "s.station_name AS nom_de_la_gare", "s.agency AS agence", "s.segment AS segmentation", "s.uic_code AS uic",
        "s.longitude AS x", "s.latitude AS y", "k.cycle_id AS id_train", "k.train_no AS num_train",
        "k.train_type AS type", "k.endpoint AS origine_destination", "k.board AS type_panneau",
        f"{_iso('k.first_shown_s')} AS premier_affichage",
        (f"CASE WHEN k.last_shown_s IS NOT NULL THEN {_day('k.last_shown_s')} "
         f"WHEN k.train_status IN ('SUP', 'IND') THEN {_day('k.scheduled_s')} ELSE '' END AS date_extract"),
        f"strftime({lt}, '%Y') AS annee",
        f"{_iso('k.scheduled_s')} AS dateheure2",
        f"printf('%02d -> %02d', hour({lt}), hour({lt}) + 1) AS creneau_horaire",
        f"CAST(dayofweek({lt}) + 1 AS INTEGER) AS jour_depart_arrivee",
        f"left(dayname({lt}), 3) AS jour_depart_arrivee1",
        f"{_dur(lead1)} AS affichage_duree1",
        f"CAST({_m(lead1)} AS VARCHAR) AS affichage_duree1_minutes",
        f"{_lead_label(lead1)} AS delai_affichage_voie_sans_retard",
        f"{_bucket(lead1)} AS duree_temps_affichage",
        "CAST(k.delay_s <> 0 AS INTEGER) AS nb_retard1",
        "CAST(k.delay_s // 60 AS INTEGER) AS dernier_retard_annonce_min",
        "CAST(k.delay_s <> 0 AS INTEGER) AS nb_retard2",
        f"{_dur('k.delay_s')} AS dernier_retard_annonce",
        f"CAST({_m(lead2)} AS VARCHAR) AS affichage_duree_2minutes",
        f"{_dur(lead2)} AS affichage_duree_2",
        f"{_lead_label(lead2)} AS delai_affichage_voie_avec_retard",
        f"{_bucket(lead2, True)} AS duree_temps_affichage2",
        f"{_target(lead1, 20)} AS taux_affichage",
        f"{_target(lead2, 20)} AS taux_affichage2",
        f"{_iso('k.delay_first_shown_s')} AS affichage_retard",
        (f"CASE WHEN k.delay_notice_s IS NULL OR k.delay_notice_s = 0 THEN '' "
         f"ELSE {_dur('k.delay_notice_s')} END AS affichage_duree_retard"),
        "k.train_status AS etat_train",
        f"{_iso('k.status_first_shown_s')} AS date_affichage_etat_train",
        f"{_notice_label('k.status_notice_s')} AS delai_affichage_etat_train_avant_depart_arrive",
        (f"CASE WHEN k.status_notice_s IS NULL OR k.status_notice_s = 0 THEN '' "
         f"ELSE CAST({_m('k.status_notice_s')} AS VARCHAR) END AS delai_affichage_etat_train_avant_depart_arrive_min"),
        "coalesce(k.from_1 || '=>' || k.to_1, '') AS quai_devoiement",
        "coalesce(k.from_2 || '=>' || k.to_2, '') AS quai_devoiement2",
        "coalesce(k.from_3 || '=>' || k.to_3, '') AS quai_devoiement3",
        "coalesce(k.from_4 || '=>' || k.to_4, '') AS quai_devoiement4",
        "k.last_platform AS dernier_quai_affiche",
        f"CAST({n_ch} AS INTEGER) AS devoiement",
        f"CAST({n_sh} AS INTEGER) AS devoiement_affiche",
        f"CAST({n_ch} - {n_sh} AS INTEGER) AS devoiement_non_affiche",
    ]
    for n, name in enumerate(["type_devoiement", "type_devoiement2", "type_devoiement3", "type_devoiement4"], 1):
        cols.append(f"CASE WHEN k.to_{n} IS NULL THEN '' WHEN k.shown_{n} THEN 'Affiche' ELSE 'Non_Affiche' END AS {name}")
    cols += [
        (f"CASE WHEN {n_sh} > 0 THEN 'Devoiement affiche' WHEN {n_ch} > 0 THEN 'Devoiement non affiche' "
         f"ELSE '' END AS carac_devoiement"),
        f"{_iso('k.last_shown_s')} AS dernier_affichage",
        f"{_iso('k.process_s')} AS date_process",
        f"CAST(coalesce({_m('abs(k.delay_notice_s)')}, 0) AS INTEGER) AS affichage_duree_retard_minutes",
        f"{_notice_label('k.delay_notice_s')} AS delai_affichage_duree_retard",
        f"{_target(lead1, 30)} AS taux_affichage_30", f"{_target(lead2, 30)} AS taux_affichage2_30",
        f"{_target(lead1, 45)} AS taux_affichage_45", f"{_target(lead2, 45)} AS taux_affichage2_45",
        f"{_target(lead1, 15)} AS taux_affichage_15", f"{_target(lead2, 15)} AS taux_affichage2_15",
        f"left(monthname({lt}), 3) AS mois",
    ]
    return ",\n  ".join(cols)


QUALITY_REPORT_SQL = _q(f"""
, st AS (SELECT DISTINCT tvs, station_name, agency, segment, uic_code, longitude, latitude FROM stclean)
SELECT
  {_report_select()}
FROM kpis k JOIN st s ON k.station = s.tvs
WHERE k.is_valid
""")

UNION_BOARDS_SQL = QUALITY_REPORT_SQL

THROUGH_TRAIN_BOARDS_SQL = _q("""
SELECT d.station, d.train_no, d.scheduled_s AS departure_s, a.scheduled_s AS arrival_s,
       a.last_platform AS arrival_platform, d.last_platform AS departure_platform,
       a.last_platform = d.last_platform AS same_platform,
       a.delay_s AS arrival_delay_s, d.delay_s AS departure_delay_s, a.delay_s = d.delay_s AS same_delay
FROM kpis d JOIN kpis a ON a.station = d.station AND a.train_no = d.train_no AND a.board = 'TGA' AND d.board = 'TGD'
  AND a.scheduled_s BETWEEN d.scheduled_s - 3600 AND d.scheduled_s
QUALIFY row_number() OVER (PARTITION BY d.station, d.train_no, d.scheduled_s ORDER BY a.scheduled_s DESC) = 1
""")

DELAY_ANNOUNCEMENT_ACCURACY_SQL = _q(f"""
, moments AS (SELECT unnest([45, 30, 20, 15]) AS minutes_before),
states AS (
  SELECT r.station, r.board, r.train_no, r.scheduled_s, minutes_before,
         arg_max(CASE WHEN delayed THEN 60 * coalesce(TRY_CAST(delay_text AS BIGINT), 0) ELSE 0 END, rn) AS shown
  FROM rk r, moments WHERE updated_s <= r.scheduled_s - 60 * minutes_before GROUP BY ALL
)
SELECT station, board, minutes_before, count(*) AS n_cycles, count(*) FILTER (shown = delay_s) AS n_exact,
       count(*) FILTER (shown < delay_s) AS n_under, count(*) FILTER (shown > delay_s) AS n_over,
       avg(abs(delay_s - shown)) AS mean_abs_error_s
FROM states JOIN kpis USING ({_K}) WHERE is_valid GROUP BY ALL
""")

NETWORK_SCORECARD_SQL = _q(f"""
, calls AS (
  SELECT DISTINCT cycle_id, k.station, k.board, k.train_no, k.scheduled_s, s.agency AS agence, s.segment AS segmentation,
    strftime({_local('k.scheduled_s')}, '%Y') AS annee, left(monthname({_local('k.scheduled_s')}), 3) AS mois,
    {_target('lead_scheduled_s', 20)} = 1 AS target, delay_s <> 0 AS late, train_status = 'SUP' AS cancelled,
    coalesce(shown_1 OR shown_2 OR shown_3 OR shown_4, false) AS changed
  FROM kpis k JOIN stclean s ON k.station = s.tvs WHERE is_valid
), once AS (
  SELECT DISTINCT 'segment' AS level, * FROM calls
  UNION ALL SELECT DISTINCT 'agency', * REPLACE (NULL AS segmentation) FROM calls
  UNION ALL SELECT DISTINCT 'network', * REPLACE (NULL AS agence, NULL AS segmentation) FROM calls
)
SELECT annee, mois, level, agence, segmentation, count(*) AS n_trains, count(*) FILTER (target) AS n_target,
       count(*) FILTER (target) / count(*) AS rate_target, count(*) FILTER (late) AS n_delayed,
       count(*) FILTER (changed) AS n_changed, count(*) FILTER (cancelled) AS n_cancelled
FROM once GROUP BY ALL
""")

STREAM_PLATFORM_ALERTS_SQL = _q(f"""
, alerts AS (
  SELECT {_K}, min(updated_s) AS first_alert_s FROM ev
  WHERE platform = '' AND status <> 'SUP' AND updated_s >= scheduled_s - 1200 AND updated_s < scheduled_s GROUP BY ALL
)
SELECT {_K}, first_alert_s, min(updated_s) FILTER (platform <> '' AND updated_s > first_alert_s) AS resolved_s
FROM ev JOIN alerts USING ({_K}) GROUP BY ALL
""")

REQUEST_READINESS_SQL = f"""
WITH asked AS ({RUN_REQUEST_DISPATCH_SQL}),
calls AS (
  SELECT request_id, job, requested_at, timezone('{ZONE}', period_start) AS first_hour,
         timezone('{ZONE}', period_end - INTERVAL 1 SECOND) AS last_second
  FROM asked JOIN run_requests USING (request_id, job) WHERE accepted
), hours AS (
  SELECT request_id, job, requested_at, unnest(generate_series(date_trunc('day', first_hour), first_hour, INTERVAL 1 HOUR)) AS slot
  FROM calls WHERE job = 'hourly'
), days AS (
  SELECT request_id, job, requested_at, unnest(generate_series(date_trunc('day', first_hour), last_second, INTERVAL 1 DAY)) AS slot
  FROM calls WHERE job <> 'hourly'
), needed AS (
  SELECT request_id, job, requested_at, strftime(slot, '%Y%m%d') || '/' || board || '-' || strftime(slot, '%Y%m%d_%H') || '.csv' AS landing_file
  FROM hours, (VALUES ('TGA'), ('TGD')) boards(board) WHERE timezone('{ZONE}', timezone('{ZONE}', slot)) = slot
  UNION ALL
  SELECT request_id, job, requested_at, strftime(slot, '%Y%m%d') || '/' || board || '-' || strftime(slot, '%Y%m%d') || '.csv'
  FROM days, (VALUES ('TGA'), ('TGD')) boards(board)
), landed AS (SELECT landing_file, min(landed_at) AS first_at FROM landing_files GROUP BY ALL)
SELECT request_id, job, requested_at, CAST(count(*) AS INTEGER) AS n_files,
       CAST(count(*) FILTER (first_at IS NULL OR first_at > requested_at) AS INTEGER) AS n_absent,
       CASE WHEN count(*) = count(first_at) THEN max(first_at) END AS ready_at,
       coalesce(list_sort(list(landing_file) FILTER (first_at IS NULL)), []) AS never_landed
FROM needed LEFT JOIN landed USING (landing_file) GROUP BY ALL
"""
