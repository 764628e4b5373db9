"""Reference SQL (DuckDB) stating what the queries over the tables return.

Each constant is one self-contained statement over the tables registered as
views under their names (applog_lines, access_docs, access_tsv). The SQL is
written independently of the Spark code: the line grammar is an RE2 pattern
with plain lazy quantifiers, the path is split with a pattern rather than
string functions, and rolled times use DuckDB interval arithmetic.
"""

from __future__ import annotations

# Any character except the Java line terminators (LF, CR, U+0085, U+2028, U+2029).
_CH = r"[^\n\r\x{85}\x{2028}\x{2029}]"
# The log-line grammar; one optional line terminator may end the line.
LINE_RE2 = (
    r"^(w[0-9]{3,4}) ([0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}) "
    + _CH + r'+? "(' + _CH + r"+?) (" + _CH + r'+?)" ' + _CH + r'+? "' + _CH
    + r'+?" "(' + _CH + r'+?)"(' + _CH + r"*)(?:\r\n|[\n\r\x{85}\x{2028}\x{2029}])?$"
)

RECORDS_CTE = f"""
WITH matched AS (
    SELECT source_file, byte_offset, landed_at, value,
           coalesce(regexp_matches(value, '{LINE_RE2}'), false) AS parsed,
           regexp_extract(value, '{LINE_RE2}', ['host', 'date', 'method', 'path', 'ua', 'other']) AS f
    FROM applog_lines
), fields AS (
    SELECT source_file, byte_offset, landed_at, value, parsed,
           CASE WHEN parsed THEN f.host END AS host,
           CASE WHEN parsed THEN f.date END AS date,
           CASE WHEN parsed THEN f.method END AS method,
           CASE WHEN parsed THEN f.path END AS path,
           CASE WHEN parsed THEN f.ua END AS ua,
           CASE WHEN parsed THEN f.other END AS other
    FROM matched
), derived AS (
    SELECT *,
           regexp_extract(path, 'opensocial_viewer_id=([0-9]+)', 1) AS digits,
           regexp_extract(path, '^\\?*([^?]*)\\?*(.*)$', 1) AS page,
           regexp_extract(path, '^\\?*([^?]*)\\?*(.*)$', 2) AS query,
           CAST(substr(date, 1, 4) AS INTEGER) AS y, CAST(substr(date, 6, 2) AS INTEGER) AS mo,
           CAST(substr(date, 9, 2) AS INTEGER) AS d, CAST(substr(date, 12, 2) AS INTEGER) AS h,
           CAST(substr(date, 15, 2) AS INTEGER) AS mi, CAST(substr(date, 18, 2) AS INTEGER) AS s
    FROM fields
), records AS (
    SELECT source_file, byte_offset, landed_at, value, parsed, host, date, method, path, ua, other,
           page, query,
           CASE WHEN parsed THEN CASE WHEN digits = '' THEN '0' ELSE digits END END AS viewer_id,
           TRY_CAST(CASE WHEN digits = '' THEN '0' ELSE digits END AS INTEGER) AS viewer,
           CAST(make_timestamp(y, 1, 1, 0, 0, 0) + to_months(mo - 1) + to_days(d - 1)
                + to_hours(h) + to_minutes(mi) + to_seconds(s) AS TIMESTAMP) AS ts,
           CASE
               WHEN NOT parsed THEN 'malformed'
               WHEN page = '' THEN 'empty_path'
               WHEN digits = '' THEN 'no_viewer'
               WHEN TRY_CAST(digits AS INTEGER) IS NULL THEN 'viewer_overflow'
               WHEN TRY_CAST(digits AS INTEGER) = 0 THEN 'zero_viewer'
               ELSE 'ok'
           END AS status
    FROM derived
), ok AS (
    SELECT * FROM records WHERE status = 'ok'
)
"""

_NEWEST = 'ORDER BY ts DESC, page, query, "date"'

PARSE_LOGS = RECORDS_CTE + "SELECT host, date, method, path, ua, other FROM records WHERE parsed"
WITH_VIEWER = RECORDS_CTE + (
    "SELECT host, date, method, path, ua, other, viewer_id, viewer FROM records WHERE parsed"
)
WITH_PAGE_QUERY = RECORDS_CTE + (
    "SELECT host, date, method, path, ua, other, page, query FROM records WHERE parsed"
)
WITH_ACCESS_TIME = RECORDS_CTE + "SELECT host, date, method, path, ua, other, ts FROM records WHERE parsed"
TO_DOCUMENTS = RECORDS_CTE + "SELECT viewer, date, page, query FROM ok"
CLASSIFY_LINES = RECORDS_CTE + "SELECT value, status FROM records"
IDENTIFIED_ONLY = RECORDS_CTE + (
    "SELECT viewer_id, host, date, method, path, page, query, ua, other, viewer FROM ok"
)
VIEWER_HISTORY = RECORDS_CTE + (
    f"SELECT viewer, date, page, query, CAST(row_number() OVER (PARTITION BY viewer {_NEWEST}) AS INTEGER) AS rank FROM ok"
)
LAST_ACCESSES = RECORDS_CTE + (
    f"SELECT viewer, date, page, query FROM ok QUALIFY row_number() OVER (PARTITION BY viewer {_NEWEST}) <= 3"
)
LAST_ACCESS_RANKED = RECORDS_CTE + (
    f"SELECT viewer, date, page, query, CAST(row_number() OVER (PARTITION BY viewer {_NEWEST}) AS INTEGER) AS rank "
    f"FROM ok QUALIFY row_number() OVER (PARTITION BY viewer {_NEWEST}) <= 3"
)
FIRST_DELIVERIES = (
    "SELECT source_file, byte_offset, arg_min(value, landed_at) AS value, min(landed_at) AS landed_at "
    "FROM applog_lines GROUP BY source_file, byte_offset"
)
LAST_ACCESS_DEDUPLICATED = RECORDS_CTE.replace(
    "FROM applog_lines",
    "FROM (SELECT source_file, byte_offset, min(landed_at) AS landed_at, min(value) AS value "
    "FROM applog_lines GROUP BY source_file, byte_offset)",
) + (
    f"SELECT viewer, date, page, query, CAST(row_number() OVER (PARTITION BY viewer {_NEWEST}) AS INTEGER) AS rank "
    f"FROM ok QUALIFY row_number() OVER (PARTITION BY viewer {_NEWEST}) <= 3"
)
TSV_LINES = RECORDS_CTE + (
    "SELECT concat_ws(chr(9), viewer_id, host, date, method, path, page, query, ua, other) AS value "
    "FROM records WHERE parsed AND page <> ''"
)
LINE_QUARANTINE = RECORDS_CTE + (
    "SELECT source_file, byte_offset, value, status FROM records WHERE status <> 'ok'"
)
LINE_STATUS_COUNTS = RECORDS_CTE + "SELECT status, count(*) AS lines FROM records GROUP BY status"
LINE_STATUS_BY_FILE = RECORDS_CTE + (
    "SELECT source_file, status, count(*) AS lines, "
    "count(*) / sum(count(*)) OVER (PARTITION BY source_file) AS share "
    "FROM records GROUP BY source_file, status"
)
DUPLICATE_LINES_REPORT = (
    "SELECT source_file, byte_offset, count(*) AS copies, count(DISTINCT landed_at) AS deliveries, "
    "min(landed_at) AS first_landed_at FROM applog_lines GROUP BY source_file, byte_offset HAVING count(*) > 1"
)
LATE_LINES_REPORT = RECORDS_CTE + (
    "SELECT DISTINCT source_file, byte_offset, landed_at, ts, "
    "CAST(date_diff('second', ts, landed_at) AS BIGINT) AS lateness_seconds "
    "FROM records WHERE parsed AND landed_at > ts + INTERVAL 2 HOUR"
)
ROLLED_DATES_REPORT = RECORDS_CTE + (
    "SELECT date, ts, count(*) AS lines FROM records WHERE parsed AND "
    "strftime(ts, '%Y-%m-%d %H:%M:%S') <> date GROUP BY date, ts"
)
VIEWER_ID_VARIANTS = RECORDS_CTE + (
    "SELECT viewer, list_sort(list(DISTINCT viewer_id)) AS variants, count(*) AS lines "
    "FROM ok GROUP BY viewer HAVING count(DISTINCT viewer_id) > 1"
)
HOURLY_ACCESSES_BY_HOST = RECORDS_CTE + (
    "SELECT host, date_trunc('hour', ts) AS hour, count(*) AS lines, "
    "count(*) FILTER (WHERE status = 'ok') AS ok_lines FROM records WHERE parsed GROUP BY ALL"
)
VIEWER_ACCESS_COUNTS = RECORDS_CTE + (
    "SELECT viewer, count(*) AS accesses, count(DISTINCT page) AS pages, min(ts) AS first_ts, "
    "max(ts) AS last_ts FROM ok GROUP BY viewer"
)
PAGE_ACCESS_COUNTS = RECORDS_CTE + (
    "SELECT page, count(*) AS accesses, count(DISTINCT viewer) AS viewers FROM ok GROUP BY page"
)
TOP_PAGES = RECORDS_CTE + (
    "SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, page) AS INTEGER) AS pos, page, "
    "count(*) AS accesses FROM ok GROUP BY page ORDER BY pos LIMIT 10"
)
TOP_VIEWERS = RECORDS_CTE + (
    "SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, viewer) AS INTEGER) AS pos, viewer, "
    "count(*) AS accesses, count(*) / (SELECT count(*) FROM ok) AS share "
    "FROM ok GROUP BY viewer ORDER BY pos LIMIT 10"
)
DAILY_ACTIVE_VIEWERS = RECORDS_CTE + (
    "SELECT CAST(ts AS DATE) AS day, count(DISTINCT viewer) AS viewers, count(*) AS accesses "
    "FROM ok GROUP BY day"
)
_ACTIVE_DAYS = (
    ", active AS (SELECT DISTINCT viewer, CAST(ts AS DATE) AS day FROM ok), "
    "firsts AS (SELECT viewer, min(day) AS first_day FROM active GROUP BY viewer) "
)
DAILY_NEW_VIEWERS = RECORDS_CTE + _ACTIVE_DAYS + (
    "SELECT a.day, count(*) FILTER (WHERE f.first_day = a.day) AS new_viewers, count(*) AS active_viewers "
    "FROM active a JOIN firsts f USING (viewer) GROUP BY a.day"
)
COHORT_RETENTION = RECORDS_CTE + _ACTIVE_DAYS + (
    ", counts AS (SELECT f.first_day AS cohort_day, CAST(a.day - f.first_day AS INTEGER) AS days_since, "
    "count(*) AS viewers FROM active a JOIN firsts f USING (viewer) GROUP BY ALL) "
    "SELECT c.cohort_day, c.days_since, c.viewers, s.viewers AS cohort_size, c.viewers / s.viewers AS share "
    "FROM counts c JOIN counts s ON s.cohort_day = c.cohort_day AND s.days_since = 0"
)
METHOD_MIX_BY_PAGE = RECORDS_CTE + (
    "SELECT page, method, count(*) AS accesses, "
    "count(*) / sum(count(*)) OVER (PARTITION BY page) AS share FROM ok GROUP BY page, method"
)
VIEWER_DAILY_ACCESSES = RECORDS_CTE + (
    "SELECT viewer, CAST(ts AS DATE) AS day, count(*) AS accesses, count(DISTINCT page) AS pages "
    "FROM ok GROUP BY viewer, day"
)
PAGE_TRANSITIONS = RECORDS_CTE + (
    ", steps AS (SELECT viewer, lag(page) OVER (PARTITION BY viewer ORDER BY ts, page, query, date) "
    "AS from_page, page AS to_page FROM ok) "
    "SELECT from_page, to_page, count(*) AS transitions, count(DISTINCT viewer) AS viewers "
    "FROM steps WHERE from_page IS NOT NULL GROUP BY from_page, to_page"
)
VIEWER_SESSIONS = RECORDS_CTE + (
    ", gaps AS (SELECT viewer, page, ts, CASE WHEN lag(ts) OVER w IS NULL "
    "OR ts - lag(ts) OVER w > INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS opens FROM ok "
    "WINDOW w AS (PARTITION BY viewer ORDER BY ts, page, query, date)), "
    "numbered AS (SELECT viewer, page, ts, CAST(sum(opens) OVER (PARTITION BY viewer ORDER BY ts "
    "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS INTEGER) AS session FROM gaps) "
    "SELECT viewer, session, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS accesses, "
    "count(DISTINCT page) AS pages FROM numbered GROUP BY viewer, session"
)
VIEWER_LAST_SEEN = RECORDS_CTE + (
    "SELECT viewer, ts, date, page, query, accesses FROM (SELECT viewer, ts, date, page, query, "
    f"count(*) OVER (PARTITION BY viewer) AS accesses, row_number() OVER (PARTITION BY viewer {_NEWEST}) AS rn "
    "FROM ok) WHERE rn = 1"
)
VIEWER_FIRST_SEEN = RECORDS_CTE + (
    "SELECT viewer, ts, date, page, query FROM ok "
    "QUALIFY row_number() OVER (PARTITION BY viewer ORDER BY ts, page, query, date) = 1"
)
LAST_ACCESS_PER_VIEWER_PAGE = RECORDS_CTE + (
    "SELECT viewer, page, date, query, CAST(row_number() OVER (PARTITION BY viewer, page "
    "ORDER BY ts DESC, query, date) AS INTEGER) AS rank FROM ok "
    "QUALIFY row_number() OVER (PARTITION BY viewer, page ORDER BY ts DESC, query, date) <= 3"
)
COMPARATOR_WRAP_VIEWERS = RECORDS_CTE + (
    "SELECT viewer, min(ts) AS first_ts, max(ts) AS last_ts, "
    "CAST(date_diff('second', min(ts), max(ts)) AS BIGINT) AS span_seconds, count(*) AS accesses "
    "FROM ok GROUP BY viewer HAVING date_diff('millisecond', min(ts), max(ts)) > 2147483647"
)
LOOKUP_VIEWER_PAGE = RECORDS_CTE + (
    ", pick AS (SELECT viewer, page FROM ok GROUP BY viewer, page ORDER BY count(*) DESC, viewer, page LIMIT 1) "
    "SELECT o.viewer, o.page, o.date, o.query, CAST(row_number() OVER (ORDER BY o.ts DESC, o.query, o.date) "
    "AS INTEGER) AS pos FROM ok o JOIN pick p ON o.viewer = p.viewer AND o.page = p.page"
)

_DOC_TS = (
    "CAST(make_timestamp(CAST(substr(date, 1, 4) AS INTEGER), 1, 1, 0, 0, 0) "
    "+ to_months(CAST(substr(date, 6, 2) AS INTEGER) - 1) + to_days(CAST(substr(date, 9, 2) AS INTEGER) - 1) "
    "+ to_hours(CAST(substr(date, 12, 2) AS INTEGER)) + to_minutes(CAST(substr(date, 15, 2) AS INTEGER)) "
    "+ to_seconds(CAST(substr(date, 18, 2) AS INTEGER)) AS TIMESTAMP)"
)

ACCESS_DOCS_VALIDATE = (
    "SELECT doc_id, problem FROM (SELECT doc_id, CASE "
    "WHEN query IS NULL THEN 'null_query' "
    "WHEN NOT regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') "
    "OR try_strptime(date, '%Y-%m-%d %H:%M:%S') IS NULL "
    "OR strftime(try_strptime(date, '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d %H:%M:%S') <> date THEN 'bad_date' "
    "WHEN viewer IS NULL OR viewer <= 0 THEN 'bad_viewer' "
    "WHEN page = '' THEN 'empty_page' END AS problem FROM access_docs) WHERE problem IS NOT NULL"
)
ACCESS_DOCS_DEDUP = (
    "SELECT min(doc_id) AS doc_id, viewer, date, page, query, count(*) AS copies "
    "FROM access_docs GROUP BY viewer, date, page, query"
)
ACCESS_DOCS_TRIM = (
    "WITH d AS (" + ACCESS_DOCS_DEDUP + ") "
    f"SELECT doc_id, viewer, date, page, query, CAST(row_number() OVER (PARTITION BY viewer ORDER BY {_DOC_TS} DESC, "
    "page, query NULLS FIRST, date, doc_id) AS INTEGER) AS rank FROM d "
    f"QUALIFY row_number() OVER (PARTITION BY viewer ORDER BY {_DOC_TS} DESC, page, query NULLS FIRST, date, doc_id) <= 3"
)
ACCESS_DOCS_LOOKUP = (
    "WITH pick AS (SELECT viewer FROM access_docs GROUP BY viewer ORDER BY count(*) DESC, viewer LIMIT 1) "
    "SELECT CAST(row_number() OVER (ORDER BY a.page, a.date DESC, a.doc_id) AS INTEGER) AS pos, "
    "a.doc_id, a.viewer, a.page, a.date, a.query FROM access_docs a JOIN pick USING (viewer)"
)
_MERGED = RECORDS_CTE + (
    ", pool AS (SELECT viewer, date, page, query, 0 AS src FROM access_docs "
    "UNION ALL SELECT viewer, date, page, query, 1 AS src FROM ok), "
    "distinct_docs AS (SELECT viewer, date, page, coalesce(query, '') AS qkey, "
    "CASE WHEN bool_or(src = 0 AND query IS NULL) THEN NULL ELSE coalesce(query, '') END AS query "
    "FROM pool GROUP BY viewer, date, page, qkey), "
    f"merged AS (SELECT viewer, date, page, query, CAST(row_number() OVER (PARTITION BY viewer ORDER BY {_DOC_TS} DESC, "
    "page, qkey, date) AS INTEGER) AS rank FROM distinct_docs "
    f"QUALIFY row_number() OVER (PARTITION BY viewer ORDER BY {_DOC_TS} DESC, page, qkey, date) <= 3) "
)
LAST_ACCESS_MERGE = _MERGED + "SELECT viewer, date, page, query, rank FROM merged"
VIEWER_DOCS_CHANGES = _MERGED + (
    ", before AS (SELECT DISTINCT viewer, date, page, query FROM access_docs) "
    "SELECT 'added' AS change, viewer, date, page, query FROM merged m WHERE NOT EXISTS "
    "(SELECT 1 FROM before b WHERE b.viewer = m.viewer AND b.date = m.date AND b.page = m.page "
    "AND coalesce(b.query, '') = coalesce(m.query, '')) "
    "UNION ALL SELECT 'removed', viewer, date, page, query FROM before b WHERE NOT EXISTS "
    "(SELECT 1 FROM merged m WHERE b.viewer = m.viewer AND b.date = m.date AND b.page = m.page "
    "AND coalesce(b.query, '') = coalesce(m.query, ''))"
)

_TSV = (
    "WITH t AS (SELECT source_file, byte_offset, string_split(regexp_replace(value, '\\r$', ''), chr(9)) AS p "
    "FROM access_tsv), r AS (SELECT source_file, byte_offset, p[1] AS viewer_id, p[2] AS host, p[3] AS date, "
    "p[4] AS method, p[5] AS path, p[6] AS page, p[7] AS query, p[8] AS ua, p[9] AS other, "
    "CASE WHEN regexp_full_match(p[1], '[0-9]+') THEN TRY_CAST(p[1] AS INTEGER) END AS viewer "
    "FROM t WHERE len(p) = 9) "
)
READ_TSV_ARCHIVE = _TSV + (
    "SELECT viewer_id, host, date, method, path, page, query, ua, other, viewer, source_file, byte_offset FROM r"
)
TSV_ARCHIVE_LAST_ACCESS = _TSV + (
    f"SELECT viewer, date, page, query, CAST(row_number() OVER (PARTITION BY viewer ORDER BY {_DOC_TS} DESC, "
    "page, query, date) AS INTEGER) AS rank FROM r WHERE viewer IS NOT NULL AND viewer <> 0 AND page <> '' "
    f"QUALIFY row_number() OVER (PARTITION BY viewer ORDER BY {_DOC_TS} DESC, page, query, date) <= 3"
)
READ_DOCUMENTS = "SELECT viewer, date, page, query FROM access_docs"
READ_LOGS = "SELECT value FROM applog_lines"

LAST_VISITORS = RECORDS_CTE + (
    ", owned AS (SELECT viewer, ts, TRY_CAST(nullif(regexp_extract(path, 'opensocial_owner_id=([0-9]+)', 1), '') "
    "AS INTEGER) AS owner FROM ok) "
    "SELECT owner, CAST(row_number() OVER (PARTITION BY owner ORDER BY max(ts) DESC, viewer) AS INTEGER) AS rank, "
    "viewer, max(ts) AS ts FROM owned WHERE owner <> 0 AND owner <> viewer GROUP BY owner, viewer QUALIFY rank <= 3"
)
PAGE_FUNNEL = RECORDS_CTE + (
    ", a AS (SELECT DISTINCT viewer, page, ts FROM ok), "
    "s1 AS (SELECT viewer, ts, CAST(ts AS DATE) AS day FROM a WHERE page = '/top'), "
    "s2 AS (SELECT s1.viewer, s1.day, s1.ts AS start, a.ts FROM s1 JOIN a ON a.viewer = s1.viewer "
    "AND a.page = '/gacha/draw' AND a.ts BETWEEN s1.ts AND s1.ts + INTERVAL 24 HOUR), "
    "s3 AS (SELECT DISTINCT s2.viewer, s2.day FROM s2 JOIN a ON a.viewer = s2.viewer "
    "AND a.page = '/gacha/result' AND a.ts BETWEEN s2.ts AND s2.start + INTERVAL 24 HOUR), "
    "reached AS (SELECT DISTINCT day, 1 AS step, viewer FROM s1 UNION ALL SELECT DISTINCT day, 2, viewer FROM s2 "
    "UNION ALL SELECT day, 3, viewer FROM s3), "
    "steps AS (SELECT DISTINCT day, step, page FROM s1, (VALUES (1, '/top'), (2, '/gacha/draw'), "
    "(3, '/gacha/result')) AS p(step, page)) "
    "SELECT day, step, page, count(viewer) AS viewers FROM steps LEFT JOIN reached USING (day, step) GROUP BY ALL"
)
# The line grammar with the response (status and size) as its only group.
_RESPONSE_RE2 = (
    r"^w[0-9]{3,4} [0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} "
    + _CH + r'+? "' + _CH + r"+? " + _CH + r'+?" (' + _CH + r'+?) "'
)
PAGE_RESPONSE_REPORT = RECORDS_CTE.replace(
    "FROM applog_lines",
    "FROM (SELECT source_file, byte_offset, min(landed_at) AS landed_at, arg_min(value, landed_at) AS value "
    "FROM applog_lines GROUP BY source_file, byte_offset)",
) + (
    f", r AS (SELECT CAST(ts AS DATE) AS day, page, regexp_extract(value, '{_RESPONSE_RE2}', 1) AS response "
    "FROM records WHERE parsed AND page <> ''), "
    "f AS (SELECT day, page, regexp_full_match(response, '[0-9]{3} [0-9]{1,12}') AS readable, response FROM r) "
    "SELECT day, page, count(*) AS requests, count(*) FILTER (WHERE readable AND response[1] = '4') AS client_errors, "
    "count(*) FILTER (WHERE readable AND response[1] = '5') AS server_errors, "
    "CAST(coalesce(sum(CASE WHEN readable THEN CAST(response[5:] AS BIGINT) END), 0) AS BIGINT) AS bytes, "
    "count(*) FILTER (WHERE NOT readable) AS unreadable FROM f GROUP BY day, page"
)
MISSING_LOG_HOURS = (
    "WITH f AS (SELECT DISTINCT regexp_extract(source_file, "
    "'/([0-9]{4}/[0-9]{2}/[0-9]{2})/([^/]+)/access_([0-9]{2})[.][^/]+$', ['day', 'host', 'hour']) AS p FROM applog_lines), "
    "d AS (SELECT DISTINCT p.host AS host, try_strptime(p.day || ' ' || p.hour, '%Y/%m/%d %H') AS hour FROM f "
    "WHERE p.host <> ''), "
    "span AS (SELECT host, unnest(generate_series(min(hour), max(hour), INTERVAL 1 HOUR)) AS hour FROM d GROUP BY host), "
    "gone AS (SELECT host, hour, hour - to_hours(row_number() OVER (PARTITION BY host ORDER BY hour)) AS run "
    "FROM span ANTI JOIN d USING (host, hour)) "
    "SELECT host, min(hour) AS first_hour, max(hour) AS last_hour, count(*) AS hours FROM gone GROUP BY host, run"
)

ORACLES = {
    "last_visitors": LAST_VISITORS,
    "page_funnel": PAGE_FUNNEL,
    "page_response_report": PAGE_RESPONSE_REPORT,
    "missing_log_hours": MISSING_LOG_HOURS,
    "read_logs": READ_LOGS,
    "parse_logs": PARSE_LOGS,
    "with_viewer": WITH_VIEWER,
    "with_page_query": WITH_PAGE_QUERY,
    "with_access_time": WITH_ACCESS_TIME,
    "to_documents": TO_DOCUMENTS,
    "classify_lines": CLASSIFY_LINES,
    "identified_only": IDENTIFIED_ONLY,
    "last_access_job": LAST_ACCESSES,
    "write_documents": LAST_ACCESSES,
    "write_lookup_table": LAST_ACCESSES,
    "write_tsv": TSV_LINES,
    "every_access_job": TO_DOCUMENTS,
    "tsv_export_job": TSV_LINES,
    "line_quarantine_job": LINE_QUARANTINE,
    "lookup_table_job": LAST_ACCESSES,
    "last_access_restart": LAST_ACCESSES,
    "last_access_merge": LAST_ACCESS_MERGE,
    "tsv_archive_last_access": TSV_ARCHIVE_LAST_ACCESS,
    "access_docs_validate": ACCESS_DOCS_VALIDATE,
    "last_access_incremental": LAST_ACCESS_DEDUPLICATED,
    "viewer_access_counts": VIEWER_ACCESS_COUNTS,
    "page_access_counts": PAGE_ACCESS_COUNTS,
    "top_pages": TOP_PAGES,
    "top_viewers": TOP_VIEWERS,
    "daily_active_viewers": DAILY_ACTIVE_VIEWERS,
    "hourly_accesses_by_host": HOURLY_ACCESSES_BY_HOST,
    "method_mix_by_page": METHOD_MIX_BY_PAGE,
    "daily_new_viewers": DAILY_NEW_VIEWERS,
    "cohort_retention": COHORT_RETENTION,
    "viewer_daily_accesses": VIEWER_DAILY_ACCESSES,
    "page_transitions": PAGE_TRANSITIONS,
    "viewer_sessions": VIEWER_SESSIONS,
    "viewer_docs_changes": VIEWER_DOCS_CHANGES,
    "read_tsv_archive": READ_TSV_ARCHIVE,
    "read_documents": READ_DOCUMENTS,
    "access_docs_lookup": ACCESS_DOCS_LOOKUP,
    "line_status_counts": LINE_STATUS_COUNTS,
    "line_status_by_file": LINE_STATUS_BY_FILE,
    "duplicate_lines_report": DUPLICATE_LINES_REPORT,
    "late_lines_report": LATE_LINES_REPORT,
    "rolled_dates_report": ROLLED_DATES_REPORT,
    "viewer_id_variants": VIEWER_ID_VARIANTS,
    "access_docs_dedup": ACCESS_DOCS_DEDUP,
    "access_docs_trim": ACCESS_DOCS_TRIM,
    "stream_last_access": LAST_ACCESS_RANKED,
    "stream_every_access_sink": TO_DOCUMENTS,
    "stream_line_status_counts": LINE_STATUS_COUNTS,
    "stream_hourly_accesses": HOURLY_ACCESSES_BY_HOST,
    "stream_restart_exactly_once": LAST_ACCESS_RANKED,
    "stream_dedup_lines": FIRST_DELIVERIES,
    "stream_viewer_last_seen": VIEWER_LAST_SEEN,
}
