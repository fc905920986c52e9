"""Reference SQL for DuckDB: the same results stated as plain SQL.

Each constant computes one job's result from the landed intake tables,
registered as DuckDB views under their table names.  The test suite runs
them next to the Spark jobs and compares the rows.  They state the rules
directly (row-number windows, subqueries), not the way the Spark jobs are
planned for scale.  Jobs whose result depends on comparing JSON payloads
regardless of key order have no reference here.
"""

# Integer text, quoted or not.
_INT = "regexp_full_match({x}, '-?[0-9]+')"


def _as_bigint(x: str) -> str:
    return f"TRY_CAST(CASE WHEN {_INT.format(x=x)} THEN {x} END AS BIGINT)"


def _as_int(x: str) -> str:
    return f"TRY_CAST(CASE WHEN {_INT.format(x=x)} THEN {x} END AS INTEGER)"


def _str(doc: str, key: str) -> str:
    return f"json_extract_string({doc}, '$.{key}')"


# The run that follows the latest landed fetch, next day at 04:00.
_RUN_TS = "(SELECT date_trunc('day', max(fetch_ts)) + INTERVAL 1 DAY + INTERVAL 4 HOUR FROM plan_fetches)"

# Valid plan records and the work-program elements of each.
_VALID_PLANS = """
valid_plans AS (
    SELECT * FROM plan_fetches
    WHERE id IS NOT NULL
      AND (academic_plan_in_field_of_study IS NULL OR json_valid(academic_plan_in_field_of_study))
      AND (wp_in_academic_plan IS NULL OR json_valid(wp_in_academic_plan))
),
plan_elements AS (
    SELECT v.id AS plan_id, v.fetch_ts, v.page, v.position, CAST(j.key AS INTEGER) AS pos,
           {wp_id} AS wp_id,
           {code} AS discipline_code, {title} AS title,
           {descr} AS description, {status} AS status
    FROM valid_plans v, json_each(v.wp_in_academic_plan) j
    WHERE json_type(v.wp_in_academic_plan) = 'ARRAY'
),
plan_fields AS (
    SELECT v.id AS plan_id, v.fetch_ts, v.page, v.position, CAST(j.key AS INTEGER) AS pos,
           {ap} AS ap_isu_id
    FROM valid_plans v, json_each(v.academic_plan_in_field_of_study) j
    WHERE json_type(v.academic_plan_in_field_of_study) = 'ARRAY'
)""".format(wp_id=_as_bigint(_str("j.value", "id")), code=_str("j.value", "discipline_code"),
            title=_str("j.value", "title"), descr=_str("j.value", "description"),
            status=_str("j.value", "status"), ap=_as_bigint(_str("j.value", "ap_isu_id")))

# The latest run's unit listing.
_UNITS_FULL = """
units_full AS (
    SELECT fak_id, fak_title, wp_list FROM (
        SELECT DISTINCT fak_id, fak_title, position, wp_list FROM unit_fetches
        WHERE CAST(fetch_ts AS DATE) = (SELECT max(CAST(fetch_ts AS DATE)) FROM unit_fetches)
          AND position IS NOT NULL)
),
unit_rows AS (
    SELECT fak_id, fak_title, CASE WHEN json_valid(wp_list) AND json_type(wp_list) = 'OBJECT' THEN wp_list END AS wp
    FROM units_full
)"""

# Plan details, plan rows, status dimension and work-program rows.
_DETAIL = """
staged_plans AS (SELECT DISTINCT id FROM valid_plans WHERE id > 7220),
usable_details AS (
    SELECT *, row_number() OVER (PARTITION BY body_id ORDER BY fetch_ts, body) AS rn
    FROM (SELECT *, {body_id} AS body_id FROM plan_detail_responses
          WHERE status_code = 200 AND json_valid(body) AND json_type(body) = 'OBJECT'
            AND request_id IN (SELECT id FROM staged_plans))
    WHERE body_id IS NOT NULL
),
details AS (
    SELECT body_id AS id, {ap} AS ap_isu_id, {on_check} AS on_check, {lab} AS laboriousness,
           CASE WHEN json_type(json_extract(body, '$.academic_plan_in_field_of_study')) <> 'NULL'
                THEN CAST(json_extract(body, '$.academic_plan_in_field_of_study') AS VARCHAR) END AS fields,
           fetch_ts AS update_ts
    FROM usable_details WHERE rn = 1
),
plans AS (
    SELECT d.ap_isu_id AS app_isu_id, d.on_check, d.laboriousness,
           {year} AS year, {qual} AS qualification, {run_ts} AS update_ts
    FROM details d, json_each(d.fields) j
    WHERE json_type(d.fields) = 'ARRAY'
),
plan_workload AS (
    SELECT DISTINCT app_isu_id, on_check, laboriousness, year,
           CASE WHEN qualification = 'master' THEN 'магистратура'
                WHEN qualification = 'bachelor' THEN 'бакалавриат'
                ELSE qualification END AS qualification, update_ts
    FROM plans
),
states AS (
    SELECT CAST(row_number() OVER (ORDER BY cop_state) AS INTEGER) AS id, cop_state,
           CASE cop_state WHEN 'AC' THEN 'одобрено' WHEN 'AR' THEN 'архив'
                          WHEN 'EX' THEN 'на экспертизе' WHEN 'RE' THEN 'на доработке'
                          ELSE 'в работе' END AS state_name
    FROM (SELECT DISTINCT status AS cop_state FROM plan_elements WHERE status IS NOT NULL)
),
unit_programs AS (
    SELECT DISTINCT fak_id AS unit_id, {wtitle} AS wp_title, {wcode} AS unit_code
    FROM unit_rows WHERE {wcode} IS NOT NULL
),
wps AS (
    SELECT DISTINCT p.wp_id, p.discipline_code, u.wp_title, s.id AS wp_status, u.unit_id,
           p.description AS wp_description, {run_ts} AS update_ts
    FROM (SELECT DISTINCT wp_id, discipline_code, description, status FROM plan_elements) p
    LEFT JOIN unit_programs u ON p.discipline_code = u.unit_code
    LEFT JOIN states s ON p.status = s.cop_state
),
wp_status AS (
    SELECT w.wp_id, w.update_ts, s.cop_state, w.wp_description
    FROM wps w JOIN states s ON w.wp_status = s.id
)""".format(ap=_as_bigint(_str("body", "ap_isu_id")), on_check=_str("body", "on_check"),
            lab=_as_int(_str("body", "laboriousness")), body_id=_as_bigint(_str("body", "id")), year=_as_int(_str("j.value", "year")),
            qual=_str("j.value", "qualification"), run_ts=_RUN_TS,
            wtitle=_str("wp", "title"), wcode=_str("wp", "discipline_code"))

# Distinct links of programs to fields of study (positional pairs within a
# record, crossed with every field of every record of the plan).
_WP_UP_SET = """
kept_pairs AS (
    SELECT DISTINCT e.plan_id, e.wp_id
    FROM plan_elements e JOIN plan_fields f
      ON e.plan_id = f.plan_id AND e.fetch_ts = f.fetch_ts AND e.page = f.page
     AND e.position = f.position AND e.pos = f.pos
    WHERE e.wp_id IS NOT NULL AND f.ap_isu_id IS NOT NULL
),
wp_up AS (
    SELECT DISTINCT k.wp_id, f.ap_isu_id AS up_id
    FROM kept_pairs k JOIN plan_fields f ON k.plan_id = f.plan_id
)"""

# Markup rows: the latest usable response per program id.
_MARKUP = """
usable_markup AS (
    SELECT fetch_ts, body, {mid} AS id FROM markup_responses
    WHERE status_code = 200 AND json_valid(body) AND json_type(body) = 'OBJECT'
),
ranked_markup AS (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetch_ts DESC) AS rn
    FROM usable_markup WHERE id IS NOT NULL
),
markup AS (
    SELECT id, {title} AS title, {code} AS discipline_code,
           CASE WHEN json_type(json_extract(body, '$.prerequisites')) <> 'NULL'
                THEN CAST(json_extract(body, '$.prerequisites') AS VARCHAR) END AS prerequisites,
           CASE WHEN json_type(json_extract(body, '$.outcomes')) <> 'NULL'
                THEN CAST(json_extract(body, '$.outcomes') AS VARCHAR) END AS outcomes
    FROM ranked_markup WHERE rn = 1
)""".format(mid=_as_bigint(_str("body", "id")), title=_str("body", "title"),
            code=_as_int(_str("body", "discipline_code")))

_WORKLOAD_OK = ("coalesce((laboriousness = 240 AND qualification = 'бакалавриат') "
                "OR (laboriousness = 120 AND qualification = 'магистратура'), false)")


def _with(*parts: str) -> str:
    return "WITH " + ",".join(parts)


LATE_LANDINGS = """
SELECT CAST(fetch_ts AS DATE) AS run_date, COUNT(*) AS "rows",
       COUNT(*) FILTER (WHERE date_diff('microsecond', fetch_ts, received_ts) > CAST(3600 AS BIGINT) * 1000000) AS late_rows,
       CAST(floor(max(date_diff('microsecond', fetch_ts, received_ts)) / 1000000.0) AS BIGINT) AS max_delay_seconds
FROM plan_fetches GROUP BY 1
"""

FAILED_REQUESTS = """
SELECT source, run_date, status_code, COUNT(*) AS requests FROM (
    SELECT 'plan_detail' AS source, CAST(fetch_ts AS DATE) AS run_date, status_code
    FROM plan_detail_responses WHERE status_code <> 200
    UNION ALL
    SELECT 'markup', CAST(fetch_ts AS DATE), status_code FROM markup_responses WHERE status_code <> 200
) GROUP BY source, run_date, status_code
"""

_PRACTICE_WIDTHS = [("discipline_code", 20), ("language", 20), ("ze_v_sem", 30),
                    ("practice_base", 20), ("structural_unit", 30)]

PRACTICE_WIDTH_VIOLATIONS = "SELECT id, fetch_ts, page, position, column_name, CAST(len AS INTEGER) AS length FROM (" + \
    " UNION ALL ".join(
        f"SELECT id, fetch_ts, page, position, '{c}' AS column_name, length({c}) AS len, {w} AS width "
        f"FROM practice_records" for c, w in _PRACTICE_WIDTHS) + ") WHERE len > width"

_PRACTICE_COLUMNS = ("discipline_code, title, year, authors, op_leader, language, qualification, kind_of_practice, "
                     "type_of_practice, way_of_doing_practice, format_practice, features_content_and_internship, "
                     "features_internship, additional_reporting_materials, form_of_certification_tools, "
                     "passed_great_mark, passed_good_mark, passed_satisfactorily_mark, not_passed_mark, "
                     "evaluation_tools_current_control, prac_isu_id, ze_v_sem, evaluation_tools_v_sem, "
                     "number_of_semesters, practice_base, structural_unit, editors, bibliographic_reference, "
                     "prerequisites, outcomes")

LOAD_PRACTICE = f"SELECT id, {_PRACTICE_COLUMNS} FROM practice_records WHERE NOT (" + " OR ".join(
    f"coalesce(length({c}) > {w}, false)" for c, w in _PRACTICE_WIDTHS) + ")"

_INTAKE = ["plan_fetches", "unit_fetches", "plan_detail_responses", "assessment_pages", "markup_responses",
           "practice_records", "plan_descriptions"]

DUPLICATE_LANDINGS = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, (SELECT COUNT(*) FROM {t}) AS \"rows\", "
    f"(SELECT COUNT(*) FROM (SELECT DISTINCT * FROM {t})) AS distinct_rows, "
    f"(SELECT COUNT(*) FROM {t}) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM {t})) AS repeated"
    for t in _INTAKE)

UNIT_TITLE_CONFLICTS = """
WITH t AS (SELECT fak_id, fak_title, min(fetch_ts) AS f, max(fetch_ts) AS l FROM unit_fetches GROUP BY fak_id, fak_title)
SELECT fak_id, COUNT(*) AS titles,
       first(fak_title ORDER BY f, fak_title NULLS FIRST) AS first_title,
       first(fak_title ORDER BY l DESC, fak_title DESC NULLS LAST) AS latest_title
FROM t GROUP BY fak_id HAVING COUNT(*) > 1
"""

LOAD_UNITS_FULL = _with(_UNITS_FULL) + " SELECT fak_id, fak_title, wp_list FROM units_full"

DETAIL_RESPONSE_VALIDATION = """
SELECT request_id, fetch_ts, problem FROM (
    SELECT request_id, fetch_ts,
        CASE WHEN NOT coalesce(json_valid(body) AND json_type(body) = 'OBJECT', false) THEN 'malformed_json'
             WHEN {bid} IS NULL OR {bid} <> request_id THEN 'id_mismatch'
             WHEN {lab} IS NOT NULL AND NOT regexp_full_match({lab}, '-?[0-9]+') THEN 'bad_laboriousness'
             WHEN json_extract(body, '$.academic_plan_in_field_of_study') IS NULL
                  OR json_type(json_extract(body, '$.academic_plan_in_field_of_study')) = 'NULL'
                  OR (json_type(json_extract(body, '$.academic_plan_in_field_of_study')) = 'ARRAY'
                      AND json_array_length(json_extract(body, '$.academic_plan_in_field_of_study')) = 0)
             THEN 'no_fields' END AS problem
    FROM plan_detail_responses WHERE status_code = 200
) WHERE problem IS NOT NULL
""".replace("{bid}", "(CASE WHEN json_valid(body) THEN " + _as_bigint(_str("body", "id")) + " END)").replace(
    "{lab}", "(CASE WHEN json_valid(body) THEN " + _str("body", "laboriousness") + " END)")

QUARANTINE_MALFORMED_JSON = """
SELECT 'plan_fetches' AS table_name, 'academic_plan_in_field_of_study' AS column_name, fetch_ts,
       academic_plan_in_field_of_study AS raw_text
FROM plan_fetches WHERE academic_plan_in_field_of_study IS NOT NULL AND NOT json_valid(academic_plan_in_field_of_study)
UNION ALL
SELECT 'plan_fetches', 'wp_in_academic_plan', fetch_ts, wp_in_academic_plan
FROM plan_fetches WHERE wp_in_academic_plan IS NOT NULL AND NOT json_valid(wp_in_academic_plan)
UNION ALL
SELECT 'unit_fetches', 'wp_list', fetch_ts, wp_list FROM unit_fetches WHERE wp_list IS NOT NULL AND NOT json_valid(wp_list)
UNION ALL
SELECT 'assessment_pages', 'body', fetch_ts, body FROM assessment_pages WHERE body IS NOT NULL AND NOT json_valid(body)
UNION ALL
SELECT 'plan_detail_responses', 'body', fetch_ts, body FROM plan_detail_responses
WHERE status_code = 200 AND body IS NOT NULL AND NOT json_valid(body)
UNION ALL
SELECT 'markup_responses', 'body', fetch_ts, body FROM markup_responses
WHERE status_code = 200 AND body IS NOT NULL AND NOT json_valid(body)
"""

LATEST_PLAN_SNAPSHOT = _with(_VALID_PLANS) + """
SELECT id, fetch_ts,
       CAST(json_array_length(academic_plan_in_field_of_study) AS INTEGER) AS n_fields,
       CAST(json_array_length(wp_in_academic_plan) AS INTEGER) AS n_programs,
       academic_plan_in_field_of_study, wp_in_academic_plan
FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetch_ts DESC, page DESC, position DESC) AS rn
      FROM valid_plans) WHERE rn = 1
"""

SHARED_DISCIPLINE_CODES = _with(_VALID_PLANS) + """
SELECT discipline_code, COUNT(DISTINCT wp_id) AS programs FROM plan_elements
WHERE wp_id IS NOT NULL AND discipline_code IS NOT NULL
GROUP BY discipline_code HAVING COUNT(DISTINCT wp_id) > 1
"""

_EDITORS_ALL_RUNS = """
editor_elements AS (
    SELECT u.fetch_ts, {eid} AS editor_id, {un} AS username, {fn} AS first_name, {ln} AS last_name,
           {em} AS email, {isu} AS isu_number
    FROM unit_fetches u, json_each(json_extract(u.wp_list, '$.editors')) j
    WHERE u.wp_list IS NOT NULL AND json_valid(u.wp_list) AND json_type(u.wp_list) = 'OBJECT'
      AND json_type(json_extract(u.wp_list, '$.editors')) = 'ARRAY'
)""".format(eid=_as_bigint(_str("j.value", "id")), un=_str("j.value", "username"),
            fn=_str("j.value", "first_name"), ln=_str("j.value", "last_name"), em=_str("j.value", "email"),
            isu=_str("j.value", "isu_number"))

EDITOR_CONFLICTS = _with(_EDITORS_ALL_RUNS) + """
SELECT editor_id, COUNT(*) AS variants, min(f) AS first_seen, max(l) AS last_seen FROM (
    SELECT editor_id, username, first_name, last_name, email, isu_number, min(fetch_ts) AS f, max(fetch_ts) AS l
    FROM editor_elements WHERE editor_id IS NOT NULL
    GROUP BY editor_id, username, first_name, last_name, email, isu_number
) GROUP BY editor_id HAVING COUNT(*) > 1
"""

EDITOR_HISTORY = _with(_EDITORS_ALL_RUNS) + """,
per_run AS (
    SELECT editor_id, CAST(fetch_ts AS DATE) AS run,
           first(struct_pack(email := email, username := username, isu_number := isu_number,
                             first_name := first_name, last_name := last_name)
                 ORDER BY email NULLS FIRST, username NULLS FIRST, isu_number NULLS FIRST,
                          first_name NULLS FIRST, last_name NULLS FIRST) AS t
    FROM editor_elements WHERE editor_id IS NOT NULL GROUP BY editor_id, run
),
marked AS (
    SELECT editor_id, run, t.username, t.first_name, t.last_name, t.email, t.isu_number,
           lag(t) OVER (PARTITION BY editor_id ORDER BY run) AS prev,
           row_number() OVER (PARTITION BY editor_id ORDER BY run) AS rn, t
    FROM per_run
),
starts AS (SELECT * FROM marked WHERE rn = 1 OR prev IS DISTINCT FROM t)
SELECT editor_id, username, first_name, last_name, email, isu_number, run AS valid_from,
       lead(run) OVER (PARTITION BY editor_id ORDER BY run) AS valid_to,
       lead(run) OVER (PARTITION BY editor_id ORDER BY run) IS NULL AS is_current
FROM starts
"""

_STATUS_BY_RUN = """
status_by_run AS (
    SELECT wp_id, CAST(fetch_ts AS DATE) AS run,
           first(status ORDER BY fetch_ts DESC, page DESC, position DESC, pos DESC) AS status
    FROM plan_elements WHERE wp_id IS NOT NULL GROUP BY wp_id, run
)"""

WP_STATUS_HISTORY = _with(_VALID_PLANS, _STATUS_BY_RUN) + """,
marked AS (
    SELECT wp_id, run, status,
           row_number() OVER (PARTITION BY wp_id ORDER BY run) AS rn,
           lag(status) OVER (PARTITION BY wp_id ORDER BY run) AS prev
    FROM status_by_run
),
starts AS (SELECT * FROM marked WHERE rn = 1 OR prev IS DISTINCT FROM status)
SELECT wp_id, status, run AS valid_from, lead(run) OVER (PARTITION BY wp_id ORDER BY run) AS valid_to,
       lead(run) OVER (PARTITION BY wp_id ORDER BY run) IS NULL AS is_current
FROM starts
"""

STATUS_TRANSITIONS = _with(_VALID_PLANS, _STATUS_BY_RUN) + """
SELECT from_status, to_status, COUNT(*) AS transitions FROM (
    SELECT lag(status) OVER (PARTITION BY wp_id ORDER BY run) AS from_status, status AS to_status,
           row_number() OVER (PARTITION BY wp_id ORDER BY run) AS rn
    FROM status_by_run
) WHERE rn > 1 AND from_status IS DISTINCT FROM to_status
GROUP BY from_status, to_status
"""

PLAN_PROGRAM_CHANGES = _with(_VALID_PLANS) + """,
latest AS (
    SELECT id AS plan_id, run, wp_in_academic_plan FROM (
        SELECT *, CAST(fetch_ts AS DATE) AS run,
               row_number() OVER (PARTITION BY id, CAST(fetch_ts AS DATE)
                                  ORDER BY fetch_ts DESC, page DESC, position DESC) AS rn
        FROM valid_plans) WHERE rn = 1
),
members AS (
    SELECT DISTINCT l.plan_id, l.run, {wid} AS wp_id
    FROM latest l, json_each(l.wp_in_academic_plan) j
    WHERE json_type(l.wp_in_academic_plan) = 'ARRAY' AND {wid} IS NOT NULL
),
pairs AS (
    SELECT plan_id, run, lag(run) OVER (PARTITION BY plan_id ORDER BY run) AS prev FROM latest
)
SELECT p.plan_id, p.run AS run_date, m.wp_id, 'added' AS change
FROM pairs p JOIN members m ON m.plan_id = p.plan_id AND m.run = p.run
WHERE p.prev IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM members o WHERE o.plan_id = p.plan_id AND o.run = p.prev AND o.wp_id = m.wp_id)
UNION ALL
SELECT p.plan_id, p.run, m.wp_id, 'removed'
FROM pairs p JOIN members m ON m.plan_id = p.plan_id AND m.run = p.prev
WHERE NOT EXISTS (
    SELECT 1 FROM members o WHERE o.plan_id = p.plan_id AND o.run = p.run AND o.wp_id = m.wp_id)
""".format(wid=_as_bigint(_str("j.value", "id")))

UNIT_PROGRAM_CHANGES = """
WITH appear AS (SELECT DISTINCT fak_id, CAST(fetch_ts AS DATE) AS run FROM unit_fetches),
members AS (
    SELECT DISTINCT fak_id, CAST(fetch_ts AS DATE) AS run, {wid} AS wp_id
    FROM unit_fetches
    WHERE position IS NOT NULL AND wp_list IS NOT NULL AND json_valid(wp_list) AND json_type(wp_list) = 'OBJECT'
      AND {wid} IS NOT NULL
),
pairs AS (SELECT fak_id, run, lag(run) OVER (PARTITION BY fak_id ORDER BY run) AS prev FROM appear)
SELECT p.fak_id, p.run AS run_date, m.wp_id, 'added' AS change
FROM pairs p JOIN members m ON m.fak_id = p.fak_id AND m.run = p.run
WHERE p.prev IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM members o WHERE o.fak_id = p.fak_id AND o.run = p.prev AND o.wp_id = m.wp_id)
UNION ALL
SELECT p.fak_id, p.run, m.wp_id, 'removed'
FROM pairs p JOIN members m ON m.fak_id = p.fak_id AND m.run = p.prev
WHERE NOT EXISTS (
    SELECT 1 FROM members o WHERE o.fak_id = p.fak_id AND o.run = p.run AND o.wp_id = m.wp_id)
""".format(wid="(CASE WHEN json_valid(wp_list) THEN " + _as_bigint(_str("wp_list", "id")) + " END)")

LOAD_PLAN_DETAILS = _with(_VALID_PLANS, _UNITS_FULL, _DETAIL) + """
SELECT id, ap_isu_id, on_check, laboriousness, fields AS academic_plan_in_field_of_study, update_ts FROM details
"""

BUILD_PLANS = _with(_VALID_PLANS, _UNITS_FULL, _DETAIL) + " SELECT * FROM plans"

MART_PLAN_WORKLOAD = _with(_VALID_PLANS, _UNITS_FULL, _DETAIL) + " SELECT * FROM plan_workload"

REPORT_WORKLOAD_CHECK = _with(_VALID_PLANS, _UNITS_FULL, _DETAIL) + f"""
SELECT CASE WHEN {_WORKLOAD_OK} THEN 'Корректно' ELSE 'Некорректно' END AS laboriousness_status,
       COUNT(*) AS count
FROM plan_workload WHERE year = 2023 GROUP BY 1
"""

APPROVED_PLAN_SHARE = _with(_VALID_PLANS, _UNITS_FULL, _DETAIL) + """
SELECT COUNT(*) AS plans, COUNT(*) FILTER (WHERE ok) AS approved,
       CASE WHEN COUNT(*) > 0 THEN (COUNT(*) FILTER (WHERE ok)) / COUNT(*) END AS share
FROM (SELECT app_isu_id, bool_or(coalesce(on_check = 'verified', false)) AS ok FROM plans
      WHERE year = 2023 AND app_isu_id IS NOT NULL GROUP BY app_isu_id)
"""

INCORRECT_WORKLOAD_SHARE = _with(_VALID_PLANS, _UNITS_FULL, _DETAIL) + f"""
SELECT COUNT(*) AS total, COUNT(*) FILTER (WHERE NOT {_WORKLOAD_OK}) AS incorrect,
       CASE WHEN COUNT(*) > 0 THEN (COUNT(*) FILTER (WHERE NOT {_WORKLOAD_OK})) / COUNT(*) END AS share
FROM plan_workload WHERE year = 2023
"""

WORKLOAD_CHECK_BY_DEGREE = _with(_VALID_PLANS, _UNITS_FULL, _DETAIL) + f"""
SELECT year, qualification, COUNT(*) AS total, COUNT(*) FILTER (WHERE NOT {_WORKLOAD_OK}) AS incorrect,
       (COUNT(*) FILTER (WHERE NOT {_WORKLOAD_OK})) / COUNT(*) AS share
FROM plan_workload GROUP BY year, qualification
"""

APPROVAL_SHARE_BY_DEGREE = _with(_VALID_PLANS, _UNITS_FULL, _DETAIL) + """
SELECT year, qualification, COUNT(DISTINCT app_isu_id) AS plans,
       COUNT(DISTINCT app_isu_id) FILTER (WHERE on_check = 'verified') AS approved,
       (COUNT(DISTINCT app_isu_id) FILTER (WHERE on_check = 'verified')) / nullif(COUNT(DISTINCT app_isu_id), 0) AS share
FROM plan_workload GROUP BY year, qualification
"""

APPROVAL_SHARE_BY_PROGRAMME = _with(_VALID_PLANS, _UNITS_FULL, _DETAIL) + """
SELECT edu_program_id, year, COUNT(*) AS plans, COUNT(*) FILTER (WHERE ok) AS approved,
       (COUNT(*) FILTER (WHERE ok)) / COUNT(*) AS share
FROM (SELECT d.edu_program_id, p.year, p.app_isu_id, bool_or(coalesce(p.on_check = 'verified', false)) AS ok
      FROM plans p LEFT JOIN plan_descriptions d ON d.id = p.app_isu_id
      WHERE p.app_isu_id IS NOT NULL GROUP BY ALL)
GROUP BY edu_program_id, year
"""

DESCRIPTION_COVERAGE = _with(_VALID_PLANS, _UNITS_FULL, _DETAIL) + """
SELECT year, COUNT(*) AS plans, COUNT(*) FILTER (WHERE described) AS described,
       (COUNT(*) FILTER (WHERE described)) / COUNT(*) AS share
FROM (SELECT DISTINCT p.year, p.app_isu_id, p.app_isu_id IN (SELECT id FROM plan_descriptions) AS described
      FROM plans p WHERE p.app_isu_id IS NOT NULL)
GROUP BY year
"""

METRICS_BY_FACULTY = _with(_VALID_PLANS, _UNITS_FULL, _DETAIL) + f""",
fac AS (SELECT id, lower(trim(faculty_name, ' \t\n\r')) AS faculty FROM plan_descriptions),
approval AS (
    SELECT faculty, COUNT(*) AS plans, COUNT(*) FILTER (WHERE ok) AS approved FROM (
        SELECT f.faculty, p.app_isu_id, bool_or(coalesce(p.on_check = 'verified', false)) AS ok
        FROM plans p LEFT JOIN fac f ON f.id = p.app_isu_id
        WHERE p.year = 2023 AND p.app_isu_id IS NOT NULL GROUP BY ALL) GROUP BY faculty
),
workload AS (
    SELECT f.faculty, COUNT(*) AS workload_rows, COUNT(*) FILTER (WHERE NOT {_WORKLOAD_OK}) AS incorrect_rows
    FROM plan_workload w LEFT JOIN fac f ON f.id = w.app_isu_id WHERE w.year = 2023 GROUP BY f.faculty
)
SELECT coalesce(a.faculty, w.faculty) AS faculty, coalesce(a.plans, 0) AS plans, coalesce(a.approved, 0) AS approved,
       CASE WHEN coalesce(a.plans, 0) > 0 THEN a.approved / a.plans END AS approved_share,
       coalesce(w.workload_rows, 0) AS workload_rows, coalesce(w.incorrect_rows, 0) AS incorrect_rows,
       CASE WHEN coalesce(w.workload_rows, 0) > 0 THEN w.incorrect_rows / w.workload_rows END AS incorrect_share
FROM approval a FULL JOIN workload w ON a.faculty IS NOT DISTINCT FROM w.faculty
"""

METRICS_BY_ACADEMIC_YEAR = _with(_VALID_PLANS, _UNITS_FULL, _DETAIL) + f""",
years AS (SELECT 2024 AS year, '2024/2025' AS academic_year UNION ALL SELECT 2025, '2025/2026'),
approval AS (
    SELECT year, COUNT(*) AS plans, COUNT(*) FILTER (WHERE ok) AS approved FROM (
        SELECT year, app_isu_id, bool_or(coalesce(on_check = 'verified', false)) AS ok FROM plans
        WHERE app_isu_id IS NOT NULL GROUP BY ALL) GROUP BY year
),
workload AS (
    SELECT year, COUNT(*) AS workload_rows, COUNT(*) FILTER (WHERE NOT {_WORKLOAD_OK}) AS incorrect_rows
    FROM plan_workload GROUP BY year
)
SELECT y.academic_year, coalesce(a.plans, 0) AS plans, coalesce(a.approved, 0) AS approved,
       CASE WHEN coalesce(a.plans, 0) > 0 THEN a.approved / a.plans END AS approved_share,
       coalesce(w.workload_rows, 0) AS workload_rows, coalesce(w.incorrect_rows, 0) AS incorrect_rows,
       CASE WHEN coalesce(w.workload_rows, 0) > 0 THEN w.incorrect_rows / w.workload_rows END AS incorrect_share
FROM years y LEFT JOIN approval a ON a.year = y.year LEFT JOIN workload w ON w.year = y.year
"""

BUILD_STATES = _with(_VALID_PLANS, _UNITS_FULL, _DETAIL) + " SELECT id, cop_state, state_name FROM states"

BUILD_WORK_PROGRAMS = _with(_VALID_PLANS, _UNITS_FULL, _DETAIL) + " SELECT * FROM wps"

MART_WP_STATUS = _with(_VALID_PLANS, _UNITS_FULL, _DETAIL) + " SELECT * FROM wp_status"

_TREND = """
buckets AS (
    SELECT CASE WHEN update_ts IS NULL THEN NULL
                ELSE isoyear(update_ts) || '-' || lpad(CAST(week(update_ts) AS VARCHAR), 2, '0') END AS time_interval,
           COUNT(*) AS n, COUNT(*) FILTER (WHERE {matched}) AS m
    FROM {rows} GROUP BY 1
)
SELECT time_interval,
       CAST(SUM(n) OVER (ORDER BY time_interval NULLS LAST ROWS UNBOUNDED PRECEDING) AS BIGINT) AS total,
       CAST(SUM(m) OVER (ORDER BY time_interval NULLS LAST ROWS UNBOUNDED PRECEDING) AS BIGINT) AS matched,
       SUM(m) OVER (ORDER BY time_interval NULLS LAST ROWS UNBOUNDED PRECEDING)
       / SUM(n) OVER (ORDER BY time_interval NULLS LAST ROWS UNBOUNDED PRECEDING) AS share
FROM buckets
"""

REPORT_ANNOTATION_TREND = _with(_VALID_PLANS, _UNITS_FULL, _DETAIL, _TREND.format(
    matched="wp_description IS NOT NULL AND wp_description <> ''", rows="wp_status"))

REPORT_APPROVAL_TREND = _with(_VALID_PLANS, _UNITS_FULL, _DETAIL, _TREND.format(
    matched="cop_state = 'AC'", rows="wp_status"))

_EDITOR_LINKS = """
wp_editor AS (
    SELECT {wid} AS wp_id, {eid} AS editor_id
    FROM unit_rows u, json_each(json_extract(u.wp, '$.editors')) j
    WHERE json_type(json_extract(u.wp, '$.editors')) = 'ARRAY'
)""".format(wid=_as_bigint(_str("u.wp", "id")), eid=_as_bigint(_str("j.value", "id")))

BUILD_WP_EDITOR = _with(_UNITS_FULL, _EDITOR_LINKS) + " SELECT * FROM wp_editor"

BUILD_EDITORS = _with(_UNITS_FULL) + """
SELECT DISTINCT {eid} AS id, {un} AS username, {fn} AS first_name, {ln} AS last_name, {em} AS email, {isu} AS isu_number
FROM unit_rows u, json_each(json_extract(u.wp, '$.editors')) j
WHERE json_type(json_extract(u.wp, '$.editors')) = 'ARRAY'
  AND {eid} IS NOT NULL
  AND NOT (coalesce(length({un}) > 50, false) OR coalesce(length({fn}) > 50, false)
           OR coalesce(length({ln}) > 50, false) OR coalesce(length({em}) > 50, false)
           OR coalesce(length({isu}) > 6, false))
""".format(eid=_as_bigint(_str("j.value", "id")), un=_str("j.value", "username"),
           fn=_str("j.value", "first_name"), ln=_str("j.value", "last_name"), em=_str("j.value", "email"),
           isu=_str("j.value", "isu_number"))

_UNITS = """
units AS (
    SELECT u.id, u.unit_title, f.faculty_id FROM (SELECT DISTINCT fak_id AS id, fak_title AS unit_title FROM units_full) u
    LEFT JOIN (SELECT faculty_name, min({fid}) AS faculty_id FROM plan_descriptions
               WHERE faculty_name IS NOT NULL AND {fid} IS NOT NULL GROUP BY faculty_name) f
      ON u.unit_title = f.faculty_name
    WHERE NOT coalesce(length(u.unit_title) > 100, false)
)""".format(fid=_as_int("faculty_id"))

BUILD_UNITS = _with(_UNITS_FULL, _UNITS) + " SELECT * FROM units"

MART_UNIT_WP_STATUS = _with(_VALID_PLANS, _UNITS_FULL, _DETAIL, _EDITOR_LINKS, _UNITS) + """
SELECT w.wp_id, w.discipline_code, w.wp_title, s.state_name, u.unit_title,
       CAST(CASE WHEN w.wp_description IS NULL THEN 0 ELSE 1 END AS SMALLINT) AS description_flag,
       CAST(COUNT(e.editor_id) AS INTEGER) AS number_of_editors
FROM wps w JOIN states s ON w.wp_status = s.id
LEFT JOIN units u ON w.unit_id = u.id
LEFT JOIN wp_editor e ON e.wp_id = w.wp_id
GROUP BY 1, 2, 3, 4, 5, 6
"""

REPORT_STATE_COUNTS = _with(_VALID_PLANS, _UNITS_FULL, _DETAIL, _WP_UP_SET) + """
SELECT state_name, COUNT(*) AS count FROM (
    SELECT DISTINCT l.up_id, s.state_name
    FROM plans p JOIN wp_up l ON p.app_isu_id = l.up_id
    JOIN wps w ON w.wp_id = l.wp_id JOIN states s ON s.id = w.wp_status
) GROUP BY state_name
"""

_UNMARKED = """
qualifying AS (
    SELECT m.* FROM markup m
    WHERE coalesce(m.prerequisites = '[]' OR m.outcomes = '[]', false)
      AND m.id IN (SELECT wp_id FROM wp_up WHERE up_id IN (SELECT app_isu_id FROM plans WHERE {years}))
)"""

REPORT_UNMARKED_COUNT = _with(_VALID_PLANS, _UNITS_FULL, _DETAIL, _WP_UP_SET, _MARKUP,
                              _UNMARKED.format(years="year = 2022")) + """
SELECT COUNT(DISTINCT discipline_code) AS count FROM qualifying
"""

REPORT_MARKUP_WORKLIST = _with(_VALID_PLANS, _UNITS_FULL, _DETAIL, _WP_UP_SET, _MARKUP,
                               _UNMARKED.format(years="year > 2021")) + """
SELECT DISTINCT discipline_code FROM qualifying
WHERE id NOT IN (SELECT wp_id FROM wps WHERE wp_status IN (SELECT id FROM states WHERE cop_state = 'RE'))
"""

LOAD_MARKUP = _with(_MARKUP) + " SELECT * FROM markup"

_ASSESSMENTS = """
pages AS (SELECT DISTINCT fetch_ts, page, body FROM assessment_pages WHERE json_valid(body) AND json_type(body) = 'OBJECT'),
records AS (
    SELECT p.fetch_ts, p.page, CAST(j.key AS INTEGER) AS pos, j.value AS r
    FROM pages p, json_each(json_extract(p.body, '$.results')) j
    WHERE json_type(json_extract(p.body, '$.results')) = 'ARRAY'
),
parsed AS (
    SELECT {id} AS id, {s_type} AS type, {s_name} AS name, {s_desc} AS description,
           TRY_CAST({s_cp} AS BOOLEAN) AS check_point, {deadline} AS deadline, {semester} AS semester,
           TRY_CAST({s_min} AS DECIMAL(38, 18)) AS min, TRY_CAST({s_max} AS DECIMAL(38, 18)) AS max,
           {s_sec} AS descipline_sections, {s_crit} AS evaluation_criteria, {wp} AS wp_id,
           fetch_ts, page, pos
    FROM records
),
assessments AS (
    SELECT * EXCLUDE (fetch_ts, page, pos, rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetch_ts DESC, page DESC, pos DESC) AS rn
        FROM parsed WHERE id IS NOT NULL) WHERE rn = 1
)""".format(id=_as_bigint(_str("r", "id")), s_type=_str("r", "type"), s_name=_str("r", "name"),
            s_desc=_str("r", "description"), s_cp=_str("r", "check_point"),
            deadline=_as_int(_str("r", "deadline")), semester=_as_int(_str("r", "semester")),
            s_min=_str("r", "min"), s_max=_str("r", "max"), s_sec=_str("r", "descipline_sections"),
            s_crit=_str("r", "evaluation_criteria"), wp=_as_bigint(_str("r", "wp_id")))

LOAD_EVALUATION_TOOLS = _with(_ASSESSMENTS) + " SELECT * FROM assessments"

ASSESSMENTS_BY_WP = _with(_ASSESSMENTS) + """
SELECT wp_id, COUNT(*) AS assessments, COUNT(*) FILTER (WHERE coalesce(check_point, false)) AS checkpoints,
       CAST(SUM(max) AS DECIMAL(38, 18)) AS max_total
FROM assessments GROUP BY wp_id
"""

ORPHAN_PROGRAM_REFERENCES = _with(_VALID_PLANS, _ASSESSMENTS, _MARKUP) + """,
known AS (
    SELECT wp_id FROM plan_elements WHERE wp_id IS NOT NULL
    UNION
    SELECT {wid} FROM unit_fetches WHERE wp_list IS NOT NULL AND json_valid(wp_list) AND json_type(wp_list) = 'OBJECT'
),
refs AS (
    SELECT 'assessment' AS source, wp_id FROM assessments WHERE wp_id IS NOT NULL
    UNION ALL SELECT 'markup', id FROM markup
)
SELECT source, wp_id, COUNT(*) AS "references" FROM refs
WHERE wp_id NOT IN (SELECT wp_id FROM known WHERE wp_id IS NOT NULL)
GROUP BY source, wp_id
""".format(wid=_as_bigint(_str("wp_list", "id")))

WP_IN_SEVERAL_STATES = _with(_VALID_PLANS, _UNITS_FULL, _DETAIL) + """
SELECT wp_id, COUNT(DISTINCT wp_status) AS states FROM wps
WHERE wp_id IS NOT NULL AND wp_status IS NOT NULL GROUP BY wp_id HAVING COUNT(DISTINCT wp_status) > 1
"""

EDITOR_PROGRAM_SHARES = _with(_VALID_PLANS, _UNITS_FULL, _DETAIL, _EDITOR_LINKS) + """,
flags AS (
    SELECT w.wp_id, bool_or(w.wp_description IS NOT NULL AND w.wp_description <> '') AS ann,
           bool_or(coalesce(w.wp_status = (SELECT id FROM states WHERE cop_state = 'AC'), false)) AS appr
    FROM wps w GROUP BY w.wp_id
)
SELECT editor_id, COUNT(*) AS programs, COUNT(*) FILTER (WHERE ann) AS annotated,
       (COUNT(*) FILTER (WHERE ann)) / COUNT(*) AS annotation_share,
       COUNT(*) FILTER (WHERE appr) AS approved, (COUNT(*) FILTER (WHERE appr)) / COUNT(*) AS approval_share
FROM (SELECT DISTINCT e.editor_id, e.wp_id FROM wp_editor e WHERE e.editor_id IS NOT NULL) l
JOIN flags f ON f.wp_id = l.wp_id
GROUP BY editor_id
"""

LOAD_WP_DETAILS = _with(_VALID_PLANS) + f"""
SELECT DISTINCT wp_id AS id, substring(discipline_code, 1, 20) AS discipline_code, title, description,
       substring(status, 1, 20) AS status, {_RUN_TS} AS update_ts
FROM plan_elements
WHERE wp_id IS NOT NULL AND discipline_code IS NOT NULL AND title IS NOT NULL AND description IS NOT NULL
  AND status IS NOT NULL
"""

METRICS_BY_PROGRAMME = _with(_VALID_PLANS, _UNITS_FULL, _DETAIL) + f""",
approval AS (
    SELECT edu_program_id, year, COUNT(*) AS plans, COUNT(*) FILTER (WHERE ok) AS approved FROM (
        SELECT d.edu_program_id, p.year, p.app_isu_id, bool_or(coalesce(p.on_check = 'verified', false)) AS ok
        FROM plans p LEFT JOIN plan_descriptions d ON d.id = p.app_isu_id
        WHERE p.app_isu_id IS NOT NULL GROUP BY ALL) GROUP BY edu_program_id, year
),
workload AS (
    SELECT d.edu_program_id, w.year, COUNT(*) AS workload_rows,
           COUNT(*) FILTER (WHERE NOT {_WORKLOAD_OK}) AS incorrect_rows
    FROM plan_workload w LEFT JOIN plan_descriptions d ON d.id = w.app_isu_id GROUP BY d.edu_program_id, w.year
)
SELECT coalesce(a.edu_program_id, w.edu_program_id) AS edu_program_id, coalesce(a.year, w.year) AS year,
       coalesce(a.plans, 0) AS plans, coalesce(a.approved, 0) AS approved,
       CASE WHEN coalesce(a.plans, 0) > 0 THEN a.approved / a.plans END AS approved_share,
       coalesce(w.workload_rows, 0) AS workload_rows, coalesce(w.incorrect_rows, 0) AS incorrect_rows,
       CASE WHEN coalesce(w.workload_rows, 0) > 0 THEN w.incorrect_rows / w.workload_rows END AS incorrect_share
FROM approval a FULL JOIN workload w
  ON a.edu_program_id IS NOT DISTINCT FROM w.edu_program_id AND a.year IS NOT DISTINCT FROM w.year
"""

CONSTRAINT_VIOLATIONS = _with(_VALID_PLANS, _UNITS_FULL, _DETAIL, _EDITORS_ALL_RUNS) + """,
editors AS (SELECT DISTINCT editor_id AS id, username, first_name, last_name, email, isu_number FROM editor_elements),
units AS (SELECT DISTINCT fak_id AS id, fak_title FROM unit_fetches),
plan_rows AS (SELECT DISTINCT * FROM plans),
state_rows AS (SELECT DISTINCT * FROM states),
unique_keys AS (
    SELECT 'editors' AS table_name, 'id' AS column_name, CAST(id AS VARCHAR) AS value, COUNT(*) AS "rows"
    FROM editors WHERE id IS NOT NULL GROUP BY id HAVING COUNT(*) > 1
    UNION ALL
    SELECT 'units', 'id', CAST(id AS VARCHAR), COUNT(*) FROM units WHERE id IS NOT NULL GROUP BY id HAVING COUNT(*) > 1
    UNION ALL
    SELECT 'states', 'state_name', state_name, COUNT(*) FROM state_rows WHERE state_name IS NOT NULL
    GROUP BY state_name HAVING COUNT(*) > 1
),
widths AS (
    SELECT 'editors' AS table_name, c.column_name, c.value FROM editors,
        (VALUES ('username', 50), ('first_name', 50), ('last_name', 50), ('email', 50), ('isu_number', 6)) w(col, width),
        LATERAL (SELECT w.col AS column_name,
                        CASE w.col WHEN 'username' THEN username WHEN 'first_name' THEN first_name
                                   WHEN 'last_name' THEN last_name WHEN 'email' THEN email
                                   ELSE isu_number END AS value) c
    WHERE length(c.value) > w.width
    UNION ALL
    SELECT 'units', 'fak_title', fak_title FROM units WHERE length(fak_title) > 100
    UNION ALL
    SELECT 'plans', 'on_check', on_check FROM plan_rows WHERE length(on_check) > 20
    UNION ALL
    SELECT 'plans', 'qualification', qualification FROM plan_rows WHERE length(qualification) > 20
    UNION ALL
    SELECT 'states', 'cop_state', cop_state FROM state_rows WHERE length(cop_state) > 2
    UNION ALL
    SELECT 'states', 'state_name', state_name FROM state_rows WHERE length(state_name) > 20
)
SELECT table_name, column_name, 'unique' AS rule, value, "rows" FROM unique_keys
UNION ALL
SELECT table_name, column_name, 'max_length', value, COUNT(*) FROM widths GROUP BY table_name, column_name, value
"""

STREAM_UNIT_LISTING_COUNTS = """
SELECT CAST(fetch_ts AS DATE) AS run_date, fak_id,
       COUNT(*) FILTER (WHERE position IS NOT NULL) AS "rows",
       COUNT(DISTINCT CASE WHEN position IS NOT NULL AND json_valid(wp_list) AND json_type(wp_list) = 'OBJECT'
                           THEN {wid} END) AS programs
FROM unit_fetches GROUP BY 1, 2
""".format(wid=_as_bigint(_str("wp_list", "id")))

STREAM_STATUS_COUNTS = _with(_VALID_PLANS, _STATUS_BY_RUN) + """
SELECT run AS run_date, status, COUNT(*) AS programs FROM status_by_run GROUP BY run, status
"""

STREAM_LATE_FETCHES = """
SELECT id, fetch_ts, received_ts, page, position FROM (
    SELECT *, max(fetch_ts) OVER (ORDER BY received_ts
                                  RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING) AS seen
    FROM plan_fetches
) WHERE fetch_ts < seen - INTERVAL 1 HOUR
"""

METRICS_BY_UNIT = _with(_VALID_PLANS, _UNITS_FULL, _DETAIL, _WP_UP_SET) + f""",
attach_all AS (SELECT DISTINCT l.up_id AS app_isu_id, w.unit_id FROM wp_up l JOIN wps w ON w.wp_id = l.wp_id),
attach AS (
    SELECT * FROM attach_all WHERE unit_id IS NOT NULL
    UNION
    SELECT * FROM attach_all a WHERE unit_id IS NULL
      AND NOT EXISTS (SELECT 1 FROM attach_all b WHERE b.app_isu_id = a.app_isu_id AND b.unit_id IS NOT NULL)
),
approval AS (
    SELECT unit_id, COUNT(*) AS plans, COUNT(*) FILTER (WHERE ok) AS approved FROM (
        SELECT a.unit_id, p.app_isu_id, bool_or(coalesce(p.on_check = 'verified', false)) AS ok
        FROM plans p LEFT JOIN attach a ON a.app_isu_id = p.app_isu_id
        WHERE p.app_isu_id IS NOT NULL GROUP BY ALL) GROUP BY unit_id
),
workload AS (
    SELECT a.unit_id, COUNT(*) AS workload_rows, COUNT(*) FILTER (WHERE NOT {_WORKLOAD_OK}) AS incorrect_rows
    FROM plan_workload w LEFT JOIN attach a ON a.app_isu_id = w.app_isu_id GROUP BY a.unit_id
)
SELECT coalesce(a.unit_id, w.unit_id) AS unit_id, coalesce(a.plans, 0) AS plans, coalesce(a.approved, 0) AS approved,
       CASE WHEN coalesce(a.plans, 0) > 0 THEN a.approved / a.plans END AS approved_share,
       coalesce(w.workload_rows, 0) AS workload_rows, coalesce(w.incorrect_rows, 0) AS incorrect_rows,
       CASE WHEN coalesce(w.workload_rows, 0) > 0 THEN w.incorrect_rows / w.workload_rows END AS incorrect_share
FROM approval a FULL JOIN workload w ON a.unit_id IS NOT DISTINCT FROM w.unit_id
"""

# The disciplines of each plan's latest structure.
_DISCIPLINES = """
structures AS (
    SELECT plan_id, body FROM (
        SELECT plan_id, body, row_number() OVER (PARTITION BY plan_id ORDER BY fetch_ts DESC, body DESC) AS rn
        FROM (SELECT *, {plan_id} AS plan_id FROM plan_structure_responses
              WHERE status_code = 200 AND json_valid(body) AND json_type(body) = 'OBJECT')
        WHERE plan_id IS NOT NULL)
    WHERE rn = 1
),
slots AS (
    SELECT plan_id, {name_b} AS block_name, {name_m} AS module_name, {slot_id} AS slot_id, {change} AS change_type,
           CASE WHEN json_type(s.value, '$.ze_v_sem') = 'ARRAY'
                THEN list_transform(json_extract_string(s.value, '$.ze_v_sem[*]'), lambda x: coalesce({number}, 0)) END AS credits,
           s.value AS slot
    FROM structures, json_each(body, '$.discipline_blocks_in_academic_plan') b,
         json_each(b.value, '$.modules_in_discipline_block') m, json_each(m.value, '$.slots') s
),
disciplines AS (
    SELECT DISTINCT plan_id, block_name, module_name, slot_id, change_type, {wp_id} AS wp_id,
           CAST(list_min(list_filter(range(1, len(credits) + 1), lambda i: credits[i] > 0)) AS INTEGER) AS first_semester,
           CAST(list_max(list_filter(range(1, len(credits) + 1), lambda i: credits[i] > 0)) AS INTEGER) AS last_semester,
           CAST(CASE WHEN credits IS NOT NULL THEN coalesce(list_sum(credits), 0) END AS INTEGER) AS credits
    FROM slots LEFT JOIN LATERAL (SELECT value FROM json_each(slot, '$.work_programs')) p ON true
)""".format(plan_id=_as_bigint(_str("body", "id")), name_b=_str("b.value", "name"), name_m=_str("m.value", "name"),
            slot_id=_as_bigint(_str("s.value", "id")), change=_str("s.value", "change_type"), number=_as_int("x"),
            wp_id=_as_bigint(_str("p.value", "id")))

BUILD_PLAN_DISCIPLINES = _with(_DISCIPLINES) + " SELECT * FROM disciplines"

PLAN_PREREQUISITE_GAPS = _with(_DISCIPLINES, _MARKUP) + """,
programs AS (
    SELECT plan_id, wp_id, min(first_semester) AS s, max(last_semester) AS e FROM disciplines
    WHERE wp_id IS NOT NULL GROUP BY ALL HAVING s IS NOT NULL
),
required AS (SELECT DISTINCT m.id AS wp_id, {item} AS item_id FROM markup m, json_each(m.prerequisites) j),
taught AS (SELECT DISTINCT m.id AS wp_id, {item} AS item_id FROM markup m, json_each(m.outcomes) j)
SELECT p.plan_id, p.wp_id, r.item_id, p.s AS start_semester, min(o.e) AS taught_semester,
       CASE WHEN min(o.e) IS NULL THEN 'never_taught' ELSE 'taught_too_late' END AS problem
FROM programs p JOIN required r ON r.wp_id = p.wp_id AND r.item_id IS NOT NULL
LEFT JOIN (SELECT plan_id, programs.wp_id, item_id, e FROM programs JOIN taught ON taught.wp_id = programs.wp_id) o
  ON o.plan_id = p.plan_id AND o.item_id = r.item_id AND o.wp_id <> p.wp_id
GROUP BY p.plan_id, p.wp_id, r.item_id, p.s
HAVING min(o.e) IS NULL OR min(o.e) >= p.s
""".format(item=_as_bigint(_str("j.value", "item.id")))

PLAN_WORKLOAD_DIAGNOSIS = _with(_VALID_PLANS, _UNITS_FULL, _DETAIL, _DISCIPLINES) + """,
totals AS (
    SELECT plan_id, coalesce(sum(credits) FILTER (WHERE slot_id IS NOT NULL), 0) AS block_credits
    FROM (SELECT plan_id, slot_id, max(credits) AS credits FROM disciplines GROUP BY ALL) GROUP BY plan_id
),
levels AS (
    SELECT DISTINCT d.id AS plan_id, {qual} AS qualification, d.laboriousness
    FROM details d, json_each(d.fields) j WHERE json_type(d.fields) = 'ARRAY'
),
compared AS (
    SELECT l.*, CASE qualification WHEN 'bachelor' THEN 240 WHEN 'master' THEN 120 END AS expected,
           CAST(block_credits AS BIGINT) AS block_credits
    FROM levels l LEFT JOIN totals t ON t.plan_id = l.plan_id
)
SELECT plan_id, qualification, laboriousness, expected, block_credits,
       CASE WHEN expected IS NULL THEN 'no_rule' WHEN block_credits IS NULL THEN 'no_blocks'
            WHEN laboriousness = expected AND block_credits = expected THEN 'correct'
            WHEN block_credits = expected THEN 'declared_wrong'
            WHEN laboriousness = expected THEN 'blocks_wrong' ELSE 'both_wrong' END AS finding
FROM compared
""".format(qual=_str("j.value", "qualification"))

PROGRAM_READINESS = _with(_VALID_PLANS, _UNITS_FULL, _EDITOR_LINKS, _ASSESSMENTS, _MARKUP) + """,
latest AS (
    SELECT id, fetch_ts, page, position FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetch_ts DESC, page DESC, position DESC) AS rn FROM valid_plans)
    WHERE rn = 1 AND json_type(academic_plan_in_field_of_study) = 'ARRAY'
      AND EXISTS (SELECT 1 FROM json_each(academic_plan_in_field_of_study) j WHERE {year} = 2024)
),
listed AS (
    SELECT DISTINCT e.* FROM plan_elements e JOIN latest l
      ON e.plan_id = l.id AND e.fetch_ts = l.fetch_ts AND e.page = l.page AND e.position = l.position
    WHERE e.wp_id IS NOT NULL
),
states AS (
    SELECT *, row_number() OVER (PARTITION BY wp_id ORDER BY fetch_ts DESC, page DESC, position DESC, pos DESC) AS rn,
           (SELECT count(DISTINCT plan_id) FROM listed o WHERE o.wp_id = l.wp_id) AS plans
    FROM listed l
),
checked AS (
    SELECT wp_id, plans, status, coalesce(description <> '', false) AS annotated, coalesce(status = 'AC', false) AS approved,
           wp_id IN (SELECT wp_id FROM assessments WHERE wp_id IS NOT NULL) AS assessed,
           EXISTS (SELECT 1 FROM markup m WHERE m.id = wp_id AND json_type(m.prerequisites) = 'ARRAY' AND json_array_length(m.prerequisites) > 0
                   AND json_type(m.outcomes) = 'ARRAY' AND json_array_length(m.outcomes) > 0) AS marked_up
    FROM states WHERE rn = 1
)
SELECT *, 4 - annotated::INTEGER - approved::INTEGER - assessed::INTEGER - marked_up::INTEGER AS missing,
       coalesce((SELECT list_sort(list(DISTINCT e.editor_id)) FROM wp_editor e WHERE e.wp_id = c.wp_id AND e.editor_id IS NOT NULL), []::BIGINT[]) AS editor_ids
FROM checked c
""".format(year=_as_bigint(_str("j.value", "year")))

DASHBOARD_BY_RUN = _with(_VALID_PLANS) + """,
runs AS (SELECT DISTINCT CAST(fetch_ts AS DATE) AS run_date FROM plan_fetches),
programs AS (
    SELECT run_date, count(*) AS programs, count(*) FILTER (WHERE description <> '') AS annotated, count(*) FILTER (WHERE status = 'AC') AS approved
    FROM (SELECT r.run_date, e.*, row_number() OVER (PARTITION BY r.run_date, wp_id ORDER BY fetch_ts DESC, page DESC, position DESC, pos DESC) AS rn
          FROM runs r JOIN plan_elements e ON CAST(e.fetch_ts AS DATE) <= r.run_date AND e.wp_id IS NOT NULL)
    WHERE rn = 1 GROUP BY run_date
),
responses AS (
    SELECT *, {plan_id} AS plan_id FROM plan_detail_responses WHERE status_code = 200 AND json_valid(body) AND json_type(body) = 'OBJECT'
),
states AS (
    SELECT * FROM (SELECT r.run_date, d.*, row_number() OVER (PARTITION BY r.run_date, plan_id ORDER BY fetch_ts DESC, body DESC) AS rn
                   FROM runs r JOIN responses d ON CAST(d.fetch_ts AS DATE) <= r.run_date AND plan_id IS NOT NULL)
    WHERE rn = 1
),
plans AS (
    SELECT run_date, count(*) AS plan_fields, count(*) FILTER (WHERE {on_check} = 'verified') AS verified,
           count(*) FILTER (WHERE NOT coalesce({load} = CASE {qual} WHEN 'bachelor' THEN 240 WHEN 'master' THEN 120 END, false)) AS incorrect
    FROM states, json_each(body, '$.academic_plan_in_field_of_study') j WHERE {year} = 2023 GROUP BY run_date
)
SELECT run_date, coalesce(programs, 0) AS programs, coalesce(annotated, 0) AS annotated, annotated / programs AS annotation_share,
       coalesce(approved, 0) AS approved, approved / programs AS approval_share,
       coalesce(plan_fields, 0) AS plan_fields, coalesce(verified, 0) AS verified, verified / plan_fields AS verified_share,
       coalesce(incorrect, 0) AS incorrect, incorrect / plan_fields AS incorrect_share
FROM runs LEFT JOIN programs USING (run_date) LEFT JOIN plans USING (run_date)
""".format(plan_id=_as_bigint(_str("body", "id")), on_check=_str("body", "on_check"), load=_as_int(_str("body", "laboriousness")),
           qual=_str("j.value", "qualification"), year=_as_bigint(_str("j.value", "year")))
