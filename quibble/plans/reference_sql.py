"""Independent SQL statements of what some jobs return, for checking the
Spark plans against another engine (DuckDB) over the same tables, each
registered as a view under its table name.  Timestamps are compared as UTC.
"""

LAYER_ROW_COUNTS_SQL = """
SELECT 'customer_rows' AS table_name, count(*) AS row_count FROM customer_rows
UNION ALL SELECT 'agent_roster', count(*) FROM agent_roster
UNION ALL SELECT 'call_log_rows', count(*) FROM call_log_rows
UNION ALL SELECT 'social_posts', count(*) FROM social_posts
UNION ALL SELECT 'web_form_rows', count(*) FROM web_form_rows
UNION ALL SELECT 'landed_files', count(*) FROM landed_files
UNION ALL SELECT 'load_ledger', count(*) FROM load_ledger
UNION ALL SELECT 'form_tables', count(*) FROM form_tables
"""

LOAD_AUDIT_SQL = """
SELECT 'call_center_logs' AS source, source_file, load_timestamp, count(*) AS rows_landed, 12 AS columns_landed
FROM call_log_rows GROUP BY ALL
UNION ALL
SELECT 'social_media', source_file, load_timestamp, count(*), 12 FROM social_posts GROUP BY ALL
UNION ALL
SELECT 'website_complaints', source_table, load_timestamp, count(*), 11 FROM web_form_rows GROUP BY ALL
UNION ALL
SELECT 'customers', source_file, load_timestamp, count(*), 10 FROM customer_rows GROUP BY ALL
"""

CALL_CENTER_FILE_MANIFEST_SQL = """
SELECT path,
       'call_center_logs' AS source,
       try_cast(split_part(path, '/', 3) AS DATE) AS load_date,
       regexp_extract(path, '[^/]*$') AS file_name,
       CASE WHEN regexp_extract(path, '[^/]*$') LIKE '%.%'
            THEN lower(regexp_extract(path, '[.]([^.]*)$', 1)) END AS extension,
       size,
       modification_time,
       size = 0 AS is_empty
FROM landed_files
WHERE starts_with(path, 'raw/call_center_logs/') AND NOT ends_with(path, '/')
"""

CALL_CENTER_PARQUET_OBJECTS_SQL = """
SELECT path, try_cast(split_part(path, '/', 3) AS DATE) AS load_date, size, modification_time
FROM landed_files
WHERE regexp_full_match(path, 'raw/call_center_logs/.*/.*[.]parquet')
"""

REJECT_BAD_INPUTS_SQL = """
WITH objects AS (
  SELECT path, split_part(path, '/', 2) AS source, size,
         CASE WHEN size = 0 THEN 'empty'
              WHEN NOT ends_with(path, '.parquet') THEN 'not_parquet'
              WHEN ends_with(regexp_extract(path, '[^/]*$'), '_tmp.parquet') THEN 'temporary' END AS reason
  FROM landed_files WHERE NOT ends_with(path, '/'))
SELECT path, source, size, reason IS NULL AS accepted, reason FROM objects
"""

DUE_LANDED_FILES_SQL = """
SELECT f.path, split_part(f.path, '/', 2) AS source, f.size, f.modification_time
FROM landed_files f
WHERE regexp_full_match(f.path, 'raw/[^/]+/[^/]+/.+[.]parquet') AND f.size > 0
  AND NOT EXISTS (SELECT 1 FROM load_ledger l
                  WHERE l.path = f.path AND l.size = f.size AND l.modification_time = f.modification_time)
"""

DISCOVERED_FORM_TABLES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY table_name) AS INTEGER) AS position, table_name, table_type
FROM form_tables
WHERE table_schema = 'public' AND table_name LIKE 'web_form_request_%'
"""

LATEST_LANDED_CALLS_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (
    PARTITION BY call_id
    ORDER BY load_timestamp DESC NULLS LAST, source_file ASC NULLS LAST, unnamed_0 ASC NULLS LAST,
             customer_id ASC NULLS LAST, agent_id ASC NULLS LAST, complaint_category ASC NULLS LAST,
             resolutionstatus ASC NULLS LAST, call_start_time ASC NULLS LAST, call_end_time ASC NULLS LAST,
             callLogsGenerationDate ASC NULLS LAST, ingestion_timestamp ASC NULLS LAST) AS rn
  FROM call_log_rows WHERE call_id IS NOT NULL)
WHERE rn = 1
UNION ALL
SELECT * FROM call_log_rows WHERE call_id IS NULL
"""

CURATED_CALL_CENTER_LOGS_SQL = """
WITH typed AS (
  SELECT complaint_category,
         unnamed_0 AS record_id,
         CAST(CAST(agent_id AS DECIMAL(38, 0)) AS BIGINT) AS agent_id,
         call_id,
         CAST(callLogsGenerationDate AS DATE) AS call_logs_generation_date,
         CAST(call_end_time AS TIMESTAMP) AS call_end_time,
         CAST(call_start_time AS TIMESTAMP) AS call_start_time,
         customer_id,
         resolutionstatus AS resolution_status,
         source_file,
         timezone('UTC', ingestion_timestamp) AS ingestion_timestamp,
         timezone('UTC', load_timestamp) AS load_timestamp
  FROM call_log_rows),
ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY call_id
    ORDER BY load_timestamp DESC NULLS LAST, source_file ASC NULLS LAST, record_id ASC NULLS LAST,
             complaint_category ASC NULLS LAST, agent_id ASC NULLS LAST, call_logs_generation_date ASC NULLS LAST,
             call_end_time ASC NULLS LAST, call_start_time ASC NULLS LAST, customer_id ASC NULLS LAST,
             resolution_status ASC NULLS LAST, ingestion_timestamp ASC NULLS LAST) AS rn
  FROM typed WHERE call_id IS NOT NULL)
SELECT * EXCLUDE (rn) FROM ranked WHERE rn = 1
UNION ALL
SELECT * FROM typed WHERE call_id IS NULL
"""

DUPLICATE_CALL_KEYS_SQL = """
SELECT 'call_center_logs' AS source, call_id AS business_key, count(*) AS n_rows,
       count(DISTINCT load_timestamp) AS n_loads,
       count(DISTINCT (unnamed_0, call_id, customer_id, agent_id, complaint_category, resolutionstatus,
                       call_start_time, call_end_time, callLogsGenerationDate, source_file,
                       ingestion_timestamp, load_timestamp)) = 1 AS identical
FROM call_log_rows WHERE call_id IS NOT NULL GROUP BY call_id HAVING count(*) > 1
"""

# Statements by the name of the job they check.
REFERENCE_SQL = {
    "layer_row_counts": LAYER_ROW_COUNTS_SQL,
    "load_audit": LOAD_AUDIT_SQL,
    "file_manifest": CALL_CENTER_FILE_MANIFEST_SQL,
    "scan_landing_source": CALL_CENTER_PARQUET_OBJECTS_SQL,
    "reject_bad_inputs": REJECT_BAD_INPUTS_SQL,
    "discover_form_tables": DISCOVERED_FORM_TABLES_SQL,
    "latest_per_key": LATEST_LANDED_CALLS_SQL,
    "curated_call_center_logs": CURATED_CALL_CENTER_LOGS_SQL,
}


# The complaint fact and what is built on it ------------------------------------
#
# Title case, lenient parsing and epoch handling written with DuckDB's own
# functions.  Word delimiters: white space and ! ? @ " ^ # $ & ~ _ , . : ; + -
# * % / \ | [ ] ( ) { } < >.

_DELIMS = r'''\s\p{Z}!?@"^#$&~_,.:;+\-*%/\\|\[\](){}<>'''


def _title(x: str) -> str:
    return (
        f"array_to_string(list_transform(regexp_extract_all({x}, '[^{_DELIMS}]*[{_DELIMS}]|[^{_DELIMS}]+'), "
        "lambda p: upper(substring(p, 1, 1)) || lower(substring(p, 2))), '')"
    )


def _lenient_ts(x: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({x}, '\\d{{4}}-\\d{{2}}-\\d{{2}}[ T]\\d{{2}}:\\d{{2}}:\\d{{2}}(\\.\\d+)?Z?') "
        f"THEN try_cast(replace(regexp_replace({x}, 'Z$', ''), 'T', ' ') AS TIMESTAMP) END"
    )


def _lenient_date(x: str) -> str:
    return f"CASE WHEN regexp_full_match({x}, '\\d{{4}}-\\d{{2}}-\\d{{2}}') THEN try_cast({x} AS DATE) END"


def _epoch_or_text(x: str) -> str:
    n = f"CAST({x} AS HUGEINT)"
    micros = (
        f"CASE WHEN {n} < 31536000000 THEN {n} * 1000000 WHEN {n} < 31536000000000 THEN {n} * 1000 "
        f"WHEN {n} < 31536000000000000 THEN {n} ELSE {n} // 1000 END"
    )
    return f"CASE WHEN regexp_full_match({x}, '\\d+') THEN make_timestamp(CAST({micros} AS BIGINT)) ELSE {_lenient_ts(x)} END"


def _newest(source: str, key: str, ties: list[str]) -> str:
    order = ", ".join(["load_timestamp DESC NULLS LAST", *[f"{c} ASC NULLS LAST" for c in ties]])
    return (
        f"SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY {key} ORDER BY {order}) AS rn "
        f"FROM {source} WHERE {key} IS NOT NULL) WHERE rn = 1 UNION ALL SELECT * FROM {source} WHERE {key} IS NULL"
    )


_CURATED_CTES = f"""
agents_typed AS (
  SELECT iD AS id, experience, state, timezone('UTC', ingestion_timestamp) AS ingestion_timestamp,
         timezone('UTC', load_timestamp) AS load_timestamp, {_title('NamE')} AS name
  FROM agent_roster),
agents AS ({_newest('agents_typed', 'id', ['name', 'experience', 'state', 'ingestion_timestamp'])}),
customers_typed AS (
  SELECT customer_id, name, email, Gender AS gender, CAST(date_of_birth AS DATE) AS date_of_birth,
         CAST(signup_date AS DATE) AS signup_date, address, source_file, ingestion_timestamp,
         timezone('UTC', load_timestamp) AS load_timestamp
  FROM customer_rows),
customers AS ({_newest('customers_typed', 'customer_id',
                       ['name', 'email', 'gender', 'date_of_birth', 'signup_date', 'address', 'source_file',
                        'ingestion_timestamp'])}),
calls_typed AS (
  SELECT complaint_category, unnamed_0 AS record_id, CAST(CAST(agent_id AS DECIMAL(38, 0)) AS BIGINT) AS agent_id,
         call_id, CAST(callLogsGenerationDate AS DATE) AS call_logs_generation_date,
         CAST(call_end_time AS TIMESTAMP) AS call_end_time, CAST(call_start_time AS TIMESTAMP) AS call_start_time,
         customer_id, resolutionstatus AS resolution_status, source_file,
         timezone('UTC', ingestion_timestamp) AS ingestion_timestamp, timezone('UTC', load_timestamp) AS load_timestamp
  FROM call_log_rows),
calls AS ({_newest('calls_typed', 'call_id',
                   ['source_file', 'record_id', 'complaint_category', 'agent_id', 'call_logs_generation_date',
                    'call_end_time', 'call_start_time', 'customer_id', 'resolution_status', 'ingestion_timestamp'])}),
social_typed AS (
  SELECT complaint_id, customer_id, CAST(CAST(agent_id AS DECIMAL(38, 0)) AS BIGINT) AS agent_id, media_channel,
         resolutionstatus AS resolution_status, source_file, {_title('complaint_category')} AS complaint_category,
         {_lenient_ts("nullif(request_date, '')")} AS request_date,
         {_lenient_ts("nullif(resolution_date, '')")} AS resolution_date,
         {_lenient_date("nullif(MediaComplaintGenerationDate, '')")} AS complaint_generation_date,
         {_epoch_or_text("nullif(CAST(ingestion_timestamp AS VARCHAR), '')")} AS ingestion_timestamp,
         timezone('UTC', load_timestamp) AS load_timestamp
  FROM social_posts),
social AS ({_newest('social_typed', 'complaint_id',
                    ['source_file', 'customer_id', 'agent_id', 'media_channel', 'resolution_status',
                     'complaint_category', 'request_date', 'resolution_date', 'complaint_generation_date',
                     'ingestion_timestamp'])}),
web_typed AS (
  SELECT request_id, customer_id, CAST(CAST(agent_id AS DECIMAL(38, 0)) AS BIGINT) AS agent_id,
         resolutionstatus AS resolution_status, source_table AS source_file,
         {_title('complaint_category')} AS complaint_category,
         {_lenient_ts("nullif(request_date, '')")} AS request_date,
         {_lenient_ts("nullif(resolution_date, '')")} AS resolution_date,
         {_lenient_date("nullif(webFormGenerationDate, '')")} AS webform_generation_date,
         {_epoch_or_text("nullif(CAST(ingestion_timestamp AS VARCHAR), '')")} AS ingestion_timestamp,
         timezone('UTC', load_timestamp) AS load_timestamp
  FROM web_form_rows),
web AS ({_newest('web_typed', 'request_id',
                 ['source_file', 'customer_id', 'agent_id', 'resolution_status', 'complaint_category',
                  'request_date', 'resolution_date', 'webform_generation_date', 'ingestion_timestamp'])})
"""

_GOLD_CTES = f"""{_CURATED_CTES},
dim_customers AS (
  SELECT customer_id, {_title('name')} AS customer_name, lower(email) AS email, gender, address, date_of_birth,
         signup_date, CAST(year(DATE '2024-07-01') - year(date_of_birth) AS BIGINT) AS age,
         CAST(date_diff('day', signup_date, DATE '2024-07-01') AS BIGINT) AS days_since_signup
  FROM customers),
dim_customers_segmented AS (
  SELECT *,
         CASE WHEN age < 25 THEN 'Youth' WHEN age BETWEEN 25 AND 44 THEN 'Adult'
              WHEN age BETWEEN 45 AND 64 THEN 'Middle-Aged' ELSE 'Senior' END AS age_segment,
         CASE WHEN days_since_signup < 180 THEN 'New' WHEN days_since_signup BETWEEN 180 AND 1095 THEN 'Regular'
              ELSE 'Loyal' END AS tenure_segment
  FROM dim_customers),
dims AS (SELECT *, age_segment || '_' || tenure_segment AS customer_segment FROM dim_customers_segmented),
complaints AS (
  SELECT 'call_center' AS channel, call_id AS complaint_id, customer_id, agent_id, complaint_category,
         call_start_time AS request_date, call_end_time AS resolution_date, resolution_status FROM calls
  UNION ALL
  SELECT 'social_media', complaint_id, customer_id, agent_id, complaint_category, request_date, resolution_date,
         resolution_status FROM social
  UNION ALL
  SELECT 'website', request_id, customer_id, agent_id, complaint_category, request_date, resolution_date,
         resolution_status FROM web),
fact AS (
  SELECT u.channel, u.complaint_id, u.customer_id, u.agent_id, u.complaint_category, u.request_date,
         u.resolution_date, u.resolution_status, c.customer_name, c.email AS customer_email,
         c.gender AS customer_gender, c.address AS customer_address, c.signup_date, c.date_of_birth,
         c.customer_segment, a.name AS agent_name, a.experience AS agent_experience, a.state AS agent_state,
         u.resolution_date IS NOT NULL AS resolved_flag,
         date_diff('hour', u.request_date, u.resolution_date) AS resolution_hours,
         date_trunc('day', u.request_date) AS request_day
  FROM complaints u
  LEFT JOIN dims c ON u.customer_id = c.customer_id
  LEFT JOIN agents a ON u.agent_id = a.id)
"""


def _with(select: str) -> str:
    return f"WITH {_GOLD_CTES}\n{select}"


_LABEL = "lower(regexp_replace({x}, '^[\\s\\p{{Z}}]+|[\\s\\p{{Z}}]+$', '', 'g'))"

CURATED_AGENTS_SQL = _with("SELECT * FROM agents")
CURATED_CUSTOMERS_SQL = _with("SELECT * FROM customers")
CURATED_SOCIAL_MEDIA_SQL = _with("SELECT * FROM social")
CURATED_WEBSITE_FORMS_SQL = _with("SELECT * FROM web")
DIM_AGENTS_SQL = _with(f"SELECT id AS agent_id, experience, state, {_title('name')} AS agent_name FROM agents")
DIM_CUSTOMERS_SQL = _with("SELECT * FROM dims")
FCT_ALL_COMPLAINTS_SQL = _with("SELECT * FROM fact")
AGG_DAILY_COMPLAINTS_SQL = _with("""
SELECT request_day, channel, count(*) AS total_complaints, count(*) FILTER (WHERE resolved_flag) AS total_resolved,
       avg(resolution_hours) AS avg_resolution_hours, count(*) FILTER (WHERE NOT resolved_flag) AS total_unresolved
FROM fact GROUP BY request_day, channel""")
AGG_AGENT_PERFORMANCE_SQL = _with("""
SELECT agent_id, agent_name, agent_experience, agent_state, count(*) AS total_complaints,
       count(*) FILTER (WHERE resolved_flag) AS total_resolved, avg(resolution_hours) AS avg_resolution_hours,
       count(*) FILTER (WHERE resolution_hours <= 24) AS cases_resolved_within_24h
FROM fact GROUP BY agent_id, agent_name, agent_experience, agent_state""")
COMPLAINTS_BY_SEGMENT_SQL = _with("""
SELECT customer_segment, channel, count(*) AS complaints, count(*) FILTER (WHERE resolved_flag) AS resolved,
       avg(resolution_hours) AS avg_resolution_hours
FROM fact GROUP BY customer_segment, channel""")
SEGMENT_POPULATION_SQL = _with("""
SELECT customer_segment, count(*) AS customers, count(age) AS with_birth_date, avg(age) AS avg_age
FROM dims GROUP BY customer_segment""")
CATEGORY_RESOLUTION_SUMMARY_SQL = _with(f"""
SELECT channel, {_LABEL.format(x='complaint_category')} AS category, count(*) AS complaints,
       count(*) FILTER (WHERE resolved_flag) AS resolved, avg(resolution_hours) AS avg_resolution_hours
FROM fact GROUP BY ALL""")
MONTHLY_CHANNEL_TREND_SQL = _with("""
SELECT CAST(date_trunc('month', request_day) AS DATE) AS month, channel, count(*) AS complaints,
       count(*) FILTER (WHERE resolved_flag) AS resolved, count(DISTINCT customer_id) AS customers
FROM fact GROUP BY ALL""")
HOURLY_REQUEST_PROFILE_SQL = _with("""
SELECT channel, CAST(isodow(request_date) AS INTEGER) AS weekday, CAST(hour(request_date) AS INTEGER) AS hour,
       count(*) AS complaints
FROM fact WHERE request_date IS NOT NULL GROUP BY ALL""")
AGENT_STATE_SUMMARY_SQL = _with("""
SELECT agent_state, agent_experience, count(DISTINCT agent_id) AS agents, count(*) AS complaints,
       count(*) FILTER (WHERE resolved_flag) AS resolved, avg(resolution_hours) AS avg_resolution_hours,
       count(*) FILTER (WHERE resolution_hours <= 24) AS within_24h
FROM fact GROUP BY agent_state, agent_experience""")
SLA_BREACH_DAILY_SQL = _with("""
SELECT request_day, channel, count(*) AS timed, count(*) FILTER (WHERE resolution_hours > 24) AS breached,
       (count(*) FILTER (WHERE resolution_hours > 24)) / count(*) AS breach_share
FROM fact WHERE resolution_hours IS NOT NULL GROUP BY request_day, channel""")
UNKNOWN_REFERENCES_SQL = _with("""
SELECT channel, count(*) AS complaints,
       count(*) FILTER (WHERE customer_id IS NULL) AS null_customer,
       count(*) FILTER (WHERE customer_id IS NOT NULL
                        AND customer_id NOT IN (SELECT customer_id FROM dims WHERE customer_id IS NOT NULL))
         AS unknown_customer,
       count(*) FILTER (WHERE agent_id IS NULL) AS null_agent,
       count(*) FILTER (WHERE agent_id IS NOT NULL AND agent_id NOT IN (SELECT id FROM agents WHERE id IS NOT NULL))
         AS unknown_agent
FROM fact GROUP BY channel""")
CUSTOMER_COMPLAINT_SUMMARY_SQL = _with("""
SELECT customer_id, count(*) AS complaints,
       count(*) FILTER (WHERE channel = 'call_center') AS call_center,
       count(*) FILTER (WHERE channel = 'social_media') AS social_media,
       count(*) FILTER (WHERE channel = 'website') AS website,
       count(*) FILTER (WHERE resolved_flag) AS resolved,
       min(request_date) AS first_request, max(request_date) AS last_request
FROM fact WHERE customer_id IS NOT NULL GROUP BY customer_id""")
CROSS_CHANNEL_CUSTOMERS_SQL = _with("""
SELECT * FROM (
  SELECT customer_id, count(*) FILTER (WHERE channel = 'call_center') AS call_center,
         count(*) FILTER (WHERE channel = 'social_media') AS social_media,
         count(*) FILTER (WHERE channel = 'website') AS website
  FROM fact WHERE customer_id IS NOT NULL GROUP BY customer_id)
WHERE call_center > 0 AND social_media > 0 AND website > 0""")
FIRST_CONTACT_CHANNEL_SQL = _with("""
SELECT customer_id, channel AS first_channel, complaint_id AS first_complaint_id, request_date AS first_request
FROM (SELECT *, row_number() OVER (PARTITION BY customer_id
                                   ORDER BY request_date, channel, complaint_id NULLS FIRST) AS rn
      FROM fact WHERE customer_id IS NOT NULL AND request_date IS NOT NULL)
WHERE rn = 1""")
CUSTOMER_COMPLAINT_GAPS_SQL = _with("""
SELECT channel, complaint_id, customer_id, request_date, prev_request_date,
       date_diff('second', prev_request_date, request_date) AS gap_seconds
FROM (SELECT channel, complaint_id, customer_id, request_date,
             lag(request_date) OVER (PARTITION BY customer_id
                                     ORDER BY request_date, channel, complaint_id NULLS FIRST) AS prev_request_date
      FROM fact WHERE customer_id IS NOT NULL AND request_date IS NOT NULL)""")
AGENT_DAILY_WORKLOAD_SQL = _with("""
SELECT agent_id, request_day, count(*) AS complaints, count(*) FILTER (WHERE resolved_flag) AS resolved,
       count(DISTINCT customer_id) AS customers
FROM fact WHERE agent_id IS NOT NULL AND request_day IS NOT NULL GROUP BY agent_id, request_day""")
STATUS_VS_RESOLUTION_SQL = _with(f"""
SELECT channel, {_LABEL.format(x='resolution_status')} AS status, resolved_flag, count(*) AS complaints
FROM fact GROUP BY ALL""")
TOP_CATEGORIES_PER_CHANNEL_SQL = _with(f"""
SELECT channel, CAST(rank AS INTEGER) AS rank, category, complaints FROM (
  SELECT channel, category, complaints,
         row_number() OVER (PARTITION BY channel ORDER BY complaints DESC, category) AS rank
  FROM (SELECT channel, {_LABEL.format(x='complaint_category')} AS category, count(*) AS complaints
        FROM fact WHERE complaint_category IS NOT NULL GROUP BY ALL))
WHERE rank <= 5""")
TOP_AGENTS_PER_STATE_SQL = _with("""
SELECT agent_state, CAST(rank AS INTEGER) AS rank, agent_id, agent_name, total_resolved FROM (
  SELECT agent_state, agent_id, agent_name, total_resolved,
         row_number() OVER (PARTITION BY agent_state ORDER BY total_resolved DESC, agent_id) AS rank
  FROM (SELECT agent_id, agent_name, agent_experience, agent_state,
               count(*) FILTER (WHERE resolved_flag) AS total_resolved
        FROM fact GROUP BY agent_id, agent_name, agent_experience, agent_state)
  WHERE agent_id IS NOT NULL AND agent_state IS NOT NULL)
WHERE rank <= 3""")
RESOLUTION_HOURS_DISTRIBUTION_SQL = _with("""
SELECT channel, resolution_hours, complaints,
       CASE WHEN resolution_hours IS NOT NULL THEN
         sum(complaints) FILTER (WHERE resolution_hours IS NOT NULL) OVER (
           PARTITION BY channel, resolution_hours IS NULL ORDER BY resolution_hours
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
         / sum(complaints) FILTER (WHERE resolution_hours IS NOT NULL) OVER (PARTITION BY channel) END
         AS cumulative_share
FROM (SELECT channel, resolution_hours, count(*) AS complaints FROM fact GROUP BY ALL)""")
EMAIL_COLLISIONS_SQL = _with("""
SELECT email, count(*) AS n_customers, list_sort(list(customer_id)) AS customer_ids
FROM (SELECT DISTINCT email, customer_id FROM dims WHERE email IS NOT NULL AND customer_id IS NOT NULL)
GROUP BY email HAVING count(*) >= 2""")

REFERENCE_SQL.update(
    {
        "curated_agents": CURATED_AGENTS_SQL,
        "curated_customers": CURATED_CUSTOMERS_SQL,
        "curated_social_media": CURATED_SOCIAL_MEDIA_SQL,
        "curated_website_forms": CURATED_WEBSITE_FORMS_SQL,
        "dim_agents": DIM_AGENTS_SQL,
        "dim_customers": DIM_CUSTOMERS_SQL,
        "fct_all_complaints": FCT_ALL_COMPLAINTS_SQL,
        "agg_daily_complaints": AGG_DAILY_COMPLAINTS_SQL,
        "agg_agent_performance": AGG_AGENT_PERFORMANCE_SQL,
        "complaints_by_segment": COMPLAINTS_BY_SEGMENT_SQL,
        "segment_population": SEGMENT_POPULATION_SQL,
        "category_resolution_summary": CATEGORY_RESOLUTION_SUMMARY_SQL,
        "monthly_channel_trend": MONTHLY_CHANNEL_TREND_SQL,
        "hourly_request_profile": HOURLY_REQUEST_PROFILE_SQL,
        "agent_state_summary": AGENT_STATE_SUMMARY_SQL,
        "sla_breach_daily": SLA_BREACH_DAILY_SQL,
        "unknown_references": UNKNOWN_REFERENCES_SQL,
        "customer_complaint_summary": CUSTOMER_COMPLAINT_SUMMARY_SQL,
        "cross_channel_customers": CROSS_CHANNEL_CUSTOMERS_SQL,
        "first_contact_channel": FIRST_CONTACT_CHANNEL_SQL,
        "customer_complaint_gaps": CUSTOMER_COMPLAINT_GAPS_SQL,
        "agent_daily_workload": AGENT_DAILY_WORKLOAD_SQL,
        "status_vs_resolution": STATUS_VS_RESOLUTION_SQL,
        "top_categories_per_channel": TOP_CATEGORIES_PER_CHANNEL_SQL,
        "top_agents_per_state": TOP_AGENTS_PER_STATE_SQL,
        "resolution_hours_distribution": RESOLUTION_HOURS_DISTRIBUTION_SQL,
        "email_collisions": EMAIL_COLLISIONS_SQL,
    }
)


# Checks, calendars, audits and histories -----------------------------------------


def _not_null(table: str, column: str) -> str:
    return (f"SELECT '{table}' AS table_name, '{column}' AS column_name, 'not_null' AS check_name, "
            f"count(*) FILTER (WHERE {column} IS NULL) AS failures FROM {table}")


def _unique(table: str, column: str) -> str:
    return (f"SELECT '{table}', '{column}', 'unique', count(*) FILTER (WHERE n > 1) FROM "
            f"(SELECT {column}, count(*) AS n FROM {table} WHERE {column} IS NOT NULL GROUP BY {column})")


def _check_statements(declared: list[tuple[str, str, list[str], list[str]]]) -> str:
    parts = []
    for table, source, not_null, unique in declared:
        parts += [_not_null(source, c).replace(f"'{source}' AS table_name", f"'{table}' AS table_name") for c in not_null]
        parts += [_unique(source, c).replace(f"SELECT '{source}',", f"SELECT '{table}',", 1) for c in unique]
    body = "\nUNION ALL\n".join(parts)
    return _with(f"SELECT table_name, column_name, check_name, failures, failures = 0 AS passed FROM ({body})")


CHECK_CURATED_LAYER_SQL = _check_statements([
    ("agents", "agents", ["id", "name", "ingestion_timestamp", "load_timestamp"], ["id"]),
    ("call_center_logs", "calls", ["record_id", "agent_id", "customer_id", "call_id", "ingestion_timestamp",
                                   "load_timestamp"], ["record_id", "call_id"]),
    ("customers", "customers", ["customer_id", "name", "email", "signup_date"], ["customer_id", "email"]),
    ("social_media", "social", ["complaint_id", "customer_id", "agent_id", "media_channel"], ["complaint_id"]),
    ("website_complaint_forms", "web", ["request_id", "customer_id", "agent_id", "complaint_category"],
     ["request_id"]),
])

CHECK_GOLD_LAYER_SQL = _check_statements([
    ("fct_all_complaints", "fact", ["complaint_id", "channel", "customer_id", "agent_id"], []),
    ("dim_customers", "dims", ["customer_id"], ["customer_id"]),
    ("dim_agents", "agents", ["id"], ["id"]),
]).replace("'dim_agents' AS table_name, 'id' AS column_name", "'dim_agents' AS table_name, 'agent_id' AS column_name"
           ).replace("SELECT 'dim_agents', 'id', 'unique'", "SELECT 'dim_agents', 'agent_id', 'unique'")

PREVIEW_COMPLAINTS_SQL = _with("SELECT * FROM fact ORDER BY channel NULLS FIRST, complaint_id NULLS FIRST LIMIT 10")

DAILY_OPEN_BACKLOG_SQL = _with("""
SELECT c.channel, CAST(d.day AS DATE) AS day,
       count(f.channel) AS open_complaints
FROM (SELECT DISTINCT channel FROM fact WHERE request_date IS NOT NULL) c
CROSS JOIN range(DATE '2024-01-01', DATE '2024-07-01', INTERVAL 1 DAY) d(day)
LEFT JOIN fact f
  ON f.channel = c.channel AND f.request_date IS NOT NULL
 AND f.request_date < d.day + INTERVAL 1 DAY
 AND (f.resolution_date IS NULL OR f.resolution_date >= d.day + INTERVAL 1 DAY)
GROUP BY c.channel, d.day""")

ROLLING_7DAY_VOLUME_SQL = _with("""
SELECT * FROM (WITH daily AS (SELECT channel, CAST(request_day AS DATE) AS day, count(*) AS n FROM fact
               WHERE request_day IS NOT NULL GROUP BY ALL),
grid AS (SELECT c.channel, CAST(d.day AS DATE) AS day
         FROM (SELECT DISTINCT channel FROM daily) c
         CROSS JOIN range((SELECT min(day) FROM daily), (SELECT max(day) FROM daily) + INTERVAL 1 DAY,
                          INTERVAL 1 DAY) d(day)),
filled AS (SELECT g.channel, g.day, coalesce(daily.n, 0) AS complaints
           FROM grid g LEFT JOIN daily ON g.channel = daily.channel AND g.day = daily.day)
SELECT channel, day, complaints,
       sum(complaints) OVER (PARTITION BY channel ORDER BY day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
         AS trailing_7d
FROM filled)""")

ARRIVAL_LAG_PROFILE_SQL = _with("""
SELECT channel, CAST(date_diff('day', CAST(request AS DATE), CAST(load_timestamp AS DATE)) AS INTEGER) AS lag_days,
       count(*) AS complaints
FROM (SELECT 'call_center' AS channel, call_start_time AS request, load_timestamp FROM calls
      UNION ALL SELECT 'social_media', request_date, load_timestamp FROM social
      UNION ALL SELECT 'website', request_date, load_timestamp FROM web)
WHERE request IS NOT NULL GROUP BY ALL""")

WEB_FORM_TABLE_COVERAGE_SQL = f"""
SELECT t.table_name, count(w.source_table) AS rows_landed, count(DISTINCT w.request_id) AS requests,
       min({_lenient_ts('w.request_date')}) AS first_request, max({_lenient_ts('w.request_date')}) AS last_request
FROM (SELECT table_name FROM form_tables WHERE table_schema = 'public' AND table_name LIKE 'web_form_request_%') t
LEFT JOIN web_form_rows w ON w.source_table = t.table_name
GROUP BY t.table_name"""

UNPARSED_DATE_VALUES_SQL = f"""
SELECT channel, column_name, raw_value, count(*) AS rows FROM (
  SELECT 'social_media' AS channel, 'request_date' AS column_name, request_date AS raw_value,
         {_lenient_ts('request_date')} IS NULL AS lost FROM social_posts
  UNION ALL SELECT 'social_media', 'resolution_date', resolution_date, {_lenient_ts('resolution_date')} IS NULL
  FROM social_posts
  UNION ALL SELECT 'social_media', 'MediaComplaintGenerationDate', MediaComplaintGenerationDate,
         {_lenient_date('MediaComplaintGenerationDate')} IS NULL FROM social_posts
  UNION ALL SELECT 'website', 'request_date', request_date, {_lenient_ts('request_date')} IS NULL FROM web_form_rows
  UNION ALL SELECT 'website', 'resolution_date', resolution_date, {_lenient_ts('resolution_date')} IS NULL
  FROM web_form_rows
  UNION ALL SELECT 'website', 'webFormGenerationDate', webFormGenerationDate,
         {_lenient_date('webFormGenerationDate')} IS NULL FROM web_form_rows)
WHERE raw_value IS NOT NULL AND raw_value <> '' AND lost
GROUP BY ALL"""

AGENT_ROSTER_CHANGES_SQL = f"""
WITH typed AS (
  SELECT iD AS id, experience, state, ingestion_timestamp, load_timestamp, {_title('NamE')} AS name
  FROM agent_roster WHERE iD IS NOT NULL),
per_snapshot AS (
  SELECT * FROM (SELECT *, row_number() OVER (
      PARTITION BY id, load_timestamp
      ORDER BY name NULLS LAST, experience NULLS LAST, state NULLS LAST, ingestion_timestamp NULLS LAST) AS rn
    FROM typed) WHERE rn = 1),
compared AS (
  SELECT id, load_timestamp,
         lag(state) OVER w AS old_state, state AS new_state,
         lag(experience) OVER w AS old_experience, experience AS new_experience,
         lag(load_timestamp) OVER w AS previous
  FROM per_snapshot WINDOW w AS (PARTITION BY id ORDER BY load_timestamp))
SELECT id AS agent_id, load_timestamp AS changed_at, old_state, new_state, old_experience, new_experience
FROM compared
WHERE previous IS NOT NULL
  AND (old_state IS DISTINCT FROM new_state OR old_experience IS DISTINCT FROM new_experience)"""


def _duplicates(source: str, table: str, key: str, columns: str) -> str:
    return (
        f"SELECT '{source}' AS source, CAST({key} AS VARCHAR) AS business_key, count(*) AS n_rows, "
        f"count(DISTINCT load_timestamp) AS n_loads, count(DISTINCT ({columns})) = 1 AS identical "
        f"FROM {table} WHERE {key} IS NOT NULL GROUP BY {key} HAVING count(*) > 1"
    )


DUPLICATE_LANDING_KEYS_SQL = "\nUNION ALL\n".join([
    _duplicates("customers", "customer_rows", "customer_id",
                "customer_id, name, email, Gender, date_of_birth, signup_date, address, source_file, "
                "ingestion_timestamp, load_timestamp"),
    _duplicates("agents", "agent_roster", "iD", "iD, NamE, experience, state, ingestion_timestamp, load_timestamp"),
    _duplicates("call_center_logs", "call_log_rows", "call_id",
                "unnamed_0, call_id, customer_id, agent_id, complaint_category, resolutionstatus, call_start_time, "
                "call_end_time, callLogsGenerationDate, source_file, ingestion_timestamp, load_timestamp"),
    _duplicates("social_media", "social_posts", "complaint_id",
                "complaint_id, customer_id, agent_id, media_channel, resolutionstatus, complaint_category, "
                "request_date, resolution_date, MediaComplaintGenerationDate, source_file, ingestion_timestamp, "
                "load_timestamp"),
    _duplicates("website_complaints", "web_form_rows", "request_id",
                "request_id, customer_id, agent_id, resolutionstatus, complaint_category, request_date, "
                "resolution_date, webFormGenerationDate, source_table, ingestion_timestamp, load_timestamp"),
])

CUSTOMER_HISTORY_SCD2_SQL = """
WITH ordered AS (
  SELECT customer_id, name, email, Gender AS gender, date_of_birth, signup_date, address,
         load_timestamp AS valid_from,
         row_number() OVER w AS pos,
         lag(name) OVER w AS p_name, lag(email) OVER w AS p_email, lag(Gender) OVER w AS p_gender,
         lag(date_of_birth) OVER w AS p_dob, lag(signup_date) OVER w AS p_signup, lag(address) OVER w AS p_address
  FROM customer_rows WHERE customer_id IS NOT NULL
  WINDOW w AS (PARTITION BY customer_id ORDER BY load_timestamp, name NULLS LAST, email NULLS LAST,
               Gender NULLS LAST, date_of_birth NULLS LAST, signup_date NULLS LAST, address NULLS LAST)),
starts AS (
  SELECT * FROM ordered
  WHERE pos = 1 OR name IS DISTINCT FROM p_name OR email IS DISTINCT FROM p_email
     OR gender IS DISTINCT FROM p_gender OR date_of_birth IS DISTINCT FROM p_dob
     OR signup_date IS DISTINCT FROM p_signup OR address IS DISTINCT FROM p_address),
versions AS (
  SELECT customer_id, CAST(row_number() OVER (PARTITION BY customer_id ORDER BY pos) AS INTEGER) AS version,
         name, email, gender, date_of_birth, signup_date, address, valid_from,
         lead(valid_from) OVER (PARTITION BY customer_id ORDER BY pos) AS valid_to
  FROM starts)
SELECT *, valid_to IS NULL AS is_current FROM versions"""

EARLIEST_LANDED_CALLS_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (
    PARTITION BY call_id
    ORDER BY load_timestamp ASC NULLS LAST, source_file ASC NULLS LAST, unnamed_0 ASC NULLS LAST,
             customer_id ASC NULLS LAST, agent_id ASC NULLS LAST, complaint_category ASC NULLS LAST,
             resolutionstatus ASC NULLS LAST, call_start_time ASC NULLS LAST, call_end_time ASC NULLS LAST,
             callLogsGenerationDate ASC NULLS LAST, ingestion_timestamp ASC NULLS LAST) AS rn
  FROM call_log_rows WHERE call_id IS NOT NULL)
WHERE rn = 1
UNION ALL
SELECT * FROM call_log_rows WHERE call_id IS NULL
"""

ALL_LANDED_CALLS_SQL = "SELECT * FROM call_log_rows"

REFERENCE_SQL.update(
    {
        "check_curated_layer": CHECK_CURATED_LAYER_SQL,
        "check_gold_layer": CHECK_GOLD_LAYER_SQL,
        "preview_complaints": PREVIEW_COMPLAINTS_SQL,
        "daily_open_backlog": DAILY_OPEN_BACKLOG_SQL,
        "rolling_7day_volume": ROLLING_7DAY_VOLUME_SQL,
        "arrival_lag_profile": ARRIVAL_LAG_PROFILE_SQL,
        "web_form_table_coverage": WEB_FORM_TABLE_COVERAGE_SQL,
        "unparsed_date_values": UNPARSED_DATE_VALUES_SQL,
        "agent_roster_changes": AGENT_ROSTER_CHANGES_SQL,
        "duplicate_landing_keys": DUPLICATE_LANDING_KEYS_SQL,
        "customer_history_scd2": CUSTOMER_HISTORY_SCD2_SQL,
        # Merged and streamed results must equal their batch statements.
        "upsert_curated_complaints": CURATED_CALL_CENTER_LOGS_SQL,
        "incremental_daily_refresh": AGG_DAILY_COMPLAINTS_SQL,
        "stream_daily_complaints": AGG_DAILY_COMPLAINTS_SQL,
        "stream_dedupe_call_logs": EARLIEST_LANDED_CALLS_SQL,
        "stream_landing_to_raw": ALL_LANDED_CALLS_SQL,
    }
)

REPEAT_CONTACT_RATE_SQL = _with("""
SELECT channel, count(*) AS resolved, count(*) FILTER (WHERE again) AS repeated,
       (count(*) FILTER (WHERE again)) / count(*) AS repeat_share
FROM (
  SELECT f.channel,
         EXISTS (SELECT 1 FROM fact o
                 WHERE o.customer_id = f.customer_id
                   AND o.request_date > greatest(f.request_date, f.resolution_date)
                   AND o.request_date <= greatest(f.request_date, f.resolution_date) + INTERVAL 7 DAY) AS again
  FROM fact f
  WHERE f.customer_id IS NOT NULL AND f.request_date IS NOT NULL AND f.resolution_date IS NOT NULL)
GROUP BY channel""")

REFERENCE_SQL["repeat_contact_rate"] = REPEAT_CONTACT_RATE_SQL
