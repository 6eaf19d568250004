-- What records, pages and runs mean, as common table expressions for the jobs' statements.
WITH RECURSIVE

entities(entity_name, module_api_name, sync_order) AS (
    VALUES ('contacts', 'Contacts', 1), ('deals', 'Deals', 2), ('users', 'users', 3)
),

runs AS (
    SELECT run_id, trigger_name, started_at, row_number() OVER (ORDER BY run_id) AS run_no,
        CASE
            WHEN trigger_name = 'adhoc' AND force_param IS NOT NULL
                THEN lower(regexp_replace(
                    force_param, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'
                )) IN ('1', 'true', 'yes', 'y')
            WHEN trigger_name IN ('adhoc', 'http')
                THEN coalesce(
                    (TRY_CAST(request_body AS JSON) -> '$.force_full')::VARCHAR
                        NOT IN ('null', 'false', '0', '0.0', '-0.0', '""', '[]', '{}'),
                    false)
            ELSE false
        END AS force_full
    FROM sync_runs
),

-- Pages ---------------------------------------------------------------------------------------

counting_replies AS (
    SELECT *,
        CASE WHEN regexp_matches(body_text, '^\s*\{') THEN TRY_CAST(body_text AS JSON) END AS body,
        body -> CASE WHEN module_api_name = 'users' THEN '$.users' ELSE '$.data' END AS listed,
        CASE WHEN json_type(listed) = 'ARRAY' THEN listed -> '$[*]' ELSE [] END AS elements,
        (body -> '$.info.more_records')::VARCHAR IS NOT DISTINCT FROM 'true' AS more_records
    FROM api_pages
    QUALIFY row_number() OVER (
        PARTITION BY run_id, module_api_name, extract_id, page_no ORDER BY reply_id DESC) = 1
),

pages_asked AS (
    SELECT DISTINCT run_id, module_api_name, extract_id, 1 AS page_no FROM api_pages
    UNION ALL
    SELECT run_id, module_api_name, extract_id, page_no + 1
    FROM pages_asked JOIN counting_replies USING (run_id, module_api_name, extract_id, page_no)
    WHERE http_status = 200 AND more_records
),

extracts AS (
    SELECT run_id, module_api_name, extract_id, page_no AS stop_page,
        CASE
            WHEN reply_id IS NULL THEN 'missing_page'
            WHEN http_status = 204 OR (http_status = 304 AND module_api_name <> 'users')
                THEN 'complete'
            WHEN http_status IS DISTINCT FROM 200 THEN 'bad_status'
            WHEN body IS NULL THEN 'bad_body'
            ELSE 'complete'
        END AS verdict
    FROM (SELECT run_id, module_api_name, extract_id, max(page_no) AS page_no
          FROM pages_asked GROUP BY ALL)
    LEFT JOIN counting_replies USING (run_id, module_api_name, extract_id, page_no)
),

page_elements AS (
    SELECT run_id, module_api_name, extract_id, page_no,
        (generate_subscripts(elements, 1) - 1)::INTEGER AS pos,
        coalesce(unnest(elements)::VARCHAR, 'null') AS payload_json
    FROM counting_replies JOIN extracts USING (run_id, module_api_name, extract_id)
    WHERE verdict = 'complete' AND page_no BETWEEN 1 AND stop_page AND http_status = 200
),

-- Payloads ------------------------------------------------------------------------------------

feed_rows AS (
    SELECT 'contacts' AS entity_name, * FROM contact_feed
    UNION ALL SELECT 'deals', * FROM deal_feed
    UNION ALL SELECT 'users', * FROM user_feed
),

stored AS (
    SELECT 'contacts' AS entity_name, * FROM contacts_raw
    UNION ALL SELECT 'deals', * FROM deals_raw
),

all_stored AS (
    SELECT * FROM stored UNION ALL BY NAME SELECT 'users' AS entity_name, * FROM users_raw
),

payloads AS MATERIALIZED (
    SELECT payload_json, row_number() OVER () AS payload_no
    FROM (
        SELECT payload_json FROM feed_rows
        UNION SELECT payload_json FROM all_stored
        UNION SELECT payload_json FROM page_elements
    )
    WHERE json_valid(payload_json) AND regexp_matches(payload_json, '^\s*\{')
),

fields AS (
    SELECT payload_no, field.key AS field_name, field.value,
        CASE field.type
            WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'OBJECT' THEN 'object'
            WHEN 'ARRAY' THEN 'array' WHEN 'NULL' THEN 'null' ELSE 'number'
        END AS json_type,
        CASE WHEN regexp_matches(field.value, '^("|-?\d+$)') THEN field.value ->> '$' END AS text,
        CASE WHEN regexp_matches(field.value -> '$.id', '^("|-?\d+$)')
            THEN field.value ->> '$.id' END AS inner_id,
        CASE WHEN regexp_matches(field.value -> '$.name', '^("|-?\d+$)')
            THEN field.value ->> '$.name' END AS inner_name,
        nullif(regexp_replace(text, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'), '') AS stripped,
        nullif(regexp_replace(inner_id, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'), '') AS link
    FROM payloads, json_each(payload_json) AS field
    QUALIFY row_number() OVER (PARTITION BY payload_no, field.key ORDER BY field.id DESC) = 1
),

-- Values are equal as JSON if they have the same atoms at the same paths.
field_contents AS (
    SELECT payload_no, field_name, any_value(text) AS text,
        md5(list_sort(list([
            node.fullkey,
            CASE WHEN node.type IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                THEN coalesce(TRY_CAST(node.atom::VARCHAR AS DECIMAL(38, 14))::VARCHAR,
                              node.atom::VARCHAR)
                ELSE coalesce(node.atom::VARCHAR, node.type)
            END
        ]))::JSON::VARCHAR) AS content
    FROM fields, json_tree(coalesce(fields.value, 'null')) AS node
    GROUP BY payload_no, field_name
),

contents AS (
    SELECT payload_json, md5(list_sort(list([field_name, content]))::JSON::VARCHAR) AS content
    FROM payloads LEFT JOIN field_contents USING (payload_no)
    GROUP BY payload_json
),

time_parts AS (
    SELECT DISTINCT text AS raw_text, stripped,
        regexp_extract(stripped,
            '^(\d{4}-\d\d-\d\d|\d{8})(?:[T ](\d\d(?::\d\d){0,2}|\d{4}|\d{6})'
            || '(?:[.,](\d+))?(?:Z|([+-])(\d\d)(?::?([0-5]\d))?)?)?$',
            ['date', 'time', 'fraction', 'sign', 'hours', 'minutes']) AS iso,
        regexp_extract(stripped, '^(\d\d?)-(\d\d?)-(\d{4}) (\d\d?):(\d\d?)(?::(\d\d?))?$',
            ['d', 'm', 'y', 'h', 'mi', 's']) AS day_first,
        replace(iso['time'], ':', '') AS clock,
        CASE
            WHEN iso['date'] <> '' AND (iso['fraction'] = '' OR length(clock) = 6) THEN 'iso'
            WHEN day_first['y'] <> '' THEN 'day_first'
        END AS shape
    FROM fields
    WHERE field_name IN ('Created_Time', 'Modified_Time') AND json_type = 'string'
),

times AS (
    SELECT raw_text, stripped, shape,
        CASE shape
            WHEN 'iso' THEN replace(iso.date, '-', '') || rpad(clock, 6, '0')
            WHEN 'day_first' THEN day_first.y || array_to_string(list_transform(
                [day_first.m, day_first.d, day_first.h, day_first.mi, day_first.s],
                lambda part: lpad(part, 2, '0')), '')
        END AS digits,
        CASE WHEN digits NOT LIKE '0000%' THEN try_strptime(digits, '%Y%m%d%H%M%S') END
            + to_microseconds(rpad(iso.fraction, 6, '0')::BIGINT)
            - to_minutes((iso.sign || '0' || iso.hours)::BIGINT * 60
                         + (iso.sign || '0' || iso.minutes)::BIGINT) AS time_utc
    FROM time_parts
),

meanings AS (
    SELECT any_value(payload_json) AS payload_json, payload_no,
        max(text) FILTER (field_name = 'id') AS source_id,
        max(stripped) FILTER (field_name = 'id') AS record_id,
        min({'rank': list_position(['Owner', 'Contact_Owner', 'Account_Owner'], field_name),
             'field': field_name, 'id': inner_id, 'name': inner_name})
            FILTER (field_name IN ('Owner', 'Contact_Owner', 'Account_Owner')
                    AND json_type = 'object' AND value::VARCHAR <> '{}') AS owner,
        max(time_utc) FILTER (field_name = 'Created_Time') AS created_time_utc,
        max(time_utc) FILTER (field_name = 'Modified_Time') AS modified_time_utc,
        max(text) FILTER (field_name = 'full_name' AND text <> '') AS given_name,
        coalesce(given_name, max(text) FILTER (field_name = 'name')) AS full_name,
        max(text) FILTER (field_name = 'email') AS email,
        max(text) FILTER (field_name = 'status') AS status
    FROM payloads
    LEFT JOIN fields USING (payload_no)
    LEFT JOIN (SELECT raw_text AS text, 'string' AS json_type, time_utc FROM times)
        USING (text, json_type)
    GROUP BY payload_no
),

details AS (
    SELECT any_value(payload_json) AS payload_json,
        max(text) FILTER (field_name = 'First_Name') AS first_name,
        max(text) FILTER (field_name = 'Last_Name') AS last_name,
        max(text) FILTER (field_name = 'Email') AS contact_email,
        max(text) FILTER (field_name = 'Phone') AS phone,
        max(text) FILTER (field_name = 'Title') AS title,
        max(text) FILTER (field_name = 'Lead_Source') AS lead_source,
        max(text) FILTER (field_name = 'Mailing_City') AS mailing_city,
        max(link) FILTER (field_name = 'Account_Name') AS account_id,
        max(value::VARCHAR = 'true')
            FILTER (field_name = 'Email_Opt_Out' AND json_type = 'boolean') AS email_opt_out,
        max([tag ->> '$' FOR tag IN json_extract(value, '$[*]') IF json_type(tag) = 'VARCHAR'])
            FILTER (field_name = 'Tags' AND json_type = 'array') AS tags,
        lower(max(stripped) FILTER (field_name = 'First_Name') || ' '
              || max(stripped) FILTER (field_name = 'Last_Name')) AS match_name,
        max(lower(stripped)) FILTER (field_name = 'Email' AND text LIKE '%@%') AS match_email,
        max(text) FILTER (field_name = 'Deal_Name') AS deal_name,
        max(lower(text)) FILTER (field_name = 'Stage') AS stage,
        max(text) FILTER (field_name = 'Type') AS deal_type,
        max(TRY_CAST(value::VARCHAR AS DECIMAL(18, 2)))
            FILTER (field_name = 'Amount' AND json_type = 'number'
                    AND abs(TRY_CAST(value::VARCHAR AS DECIMAL(38, 20))) < 1000000000000) AS amount,
        max(TRY_CAST(text AS INTEGER))
            FILTER (field_name = 'Seats' AND regexp_full_match(text, '\d{1,9}')) AS seats,
        max(TRY_CAST(text AS DATE))
            FILTER (field_name = 'Closing_Date' AND regexp_full_match(text, '\d{4}-\d\d-\d\d')
                    AND text NOT LIKE '0000%') AS closing_date,
        max(link) FILTER (field_name = 'Contact_Name') AS contact_id,
        max(link) FILTER (field_name = 'Reporting_To') AS reporting_to
    FROM payloads JOIN fields USING (payload_no)
    GROUP BY payload_no
),

-- Records -------------------------------------------------------------------------------------

typed AS (
    SELECT *, owner.id AS owner_id, owner.name AS owner_name,
        list_filter(
            CASE WHEN entity_name = 'users'
                THEN [('record_id', record_id, 100), ('full_name', full_name, 255),
                      ('email', email, 320), ('status', status, 100)]
                ELSE [('record_id', record_id, 100), ('owner_id', owner.id, 100),
                      ('owner_name', owner.name, 255)]
            END,
            lambda c: record_id IS NOT NULL
                AND length(regexp_replace(c[2], '[\x{10000}-\x{10FFFF}]', '..', 'g')) > c[3]
        ) AS too_wide,
        len(too_wide) > 0 AS over_wide
    FROM (
        SELECT 'feed' AS origin, *, [arrival_no] AS arrival FROM feed_rows
        UNION ALL BY NAME
        SELECT 'pages' AS origin, * EXCLUDE (sync_order),
            [run_id, extract_id, page_no, pos] AS arrival
        FROM page_elements JOIN entities USING (module_api_name)
    )
    LEFT JOIN meanings USING (payload_json)
),

feed AS (SELECT * FROM typed WHERE origin = 'feed'),

record_feed AS (SELECT * FROM feed WHERE entity_name <> 'users'),

keyed_feed AS (SELECT * FROM record_feed WHERE record_id IS NOT NULL),

last_arrivals AS (
    SELECT * FROM feed WHERE record_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY entity_name, record_id ORDER BY arrival_no DESC) = 1
),

-- Each contact's and deal's stored row, followed by its feed rows.
sequences AS (
    SELECT *, row_number() OVER (
        PARTITION BY entity_name, record_id ORDER BY arrival_no NULLS FIRST) AS place
    FROM (SELECT * FROM stored UNION ALL BY NAME SELECT * FROM keyed_feed)
),

contacts AS (SELECT * FROM contacts_raw LEFT JOIN details USING (payload_json)),

deals AS (SELECT * FROM deals_raw LEFT JOIN details USING (payload_json)),

managers AS (
    SELECT users.record_id, manager.record_id AS manager_id
    FROM users_raw AS users
    LEFT JOIN details USING (payload_json)
    LEFT JOIN users_raw AS manager ON manager.record_id = reporting_to
),

-- Everyone whom a user reaches, the user included, by the shortest way.
superiors AS (
    SELECT record_id, record_id AS superior_id, 0 AS steps, [record_id] AS seen FROM users_raw
    UNION ALL
    SELECT superiors.record_id, manager_id, steps + 1, list_append(seen, manager_id)
    FROM superiors JOIN managers ON managers.record_id = superior_id
    WHERE NOT list_contains(seen, manager_id)
),

-- Loading without a time bound ------------------------------------------------------------------

broken_batches AS (
    SELECT DISTINCT 'pages' AS origin, entity_name, run_id
    FROM extracts JOIN entities USING (module_api_name) WHERE verdict <> 'complete'
),

rejected_batches AS (
    SELECT * FROM broken_batches UNION SELECT origin, entity_name, run_id FROM typed WHERE over_wide
),

accepted AS (SELECT * FROM typed ANTI JOIN rejected_batches USING (origin, entity_name, run_id)),

loaded AS (
    SELECT *, TIMESTAMP '2024-03-16' AS last_synced_at_utc FROM accepted WHERE record_id IS NOT NULL
    QUALIFY arrival = max(arrival) OVER (PARTITION BY origin, entity_name, record_id)
),

-- Run after run, without validation -------------------------------------------------------------

marks_before AS (
    SELECT entity_name, lookback_minutes, 1::BIGINT AS run_no, last_modified_time_utc AS mark
    FROM entities LEFT JOIN sync_state USING (entity_name),
        unnest([0, 5, 15, 60, 1440]) AS choices(lookback_minutes)
    WHERE entity_name <> 'users'
    UNION ALL
    SELECT m.entity_name, lookback_minutes, m.run_no + 1, coalesce(max(modified_time_utc), mark)
    FROM marks_before AS m
    JOIN runs ON runs.run_no = m.run_no
    LEFT JOIN record_feed AS f ON f.entity_name = m.entity_name AND f.run_id = runs.run_id
        AND (force_full OR mark IS NULL
             OR modified_time_utc >= date_trunc('second', mark - to_minutes(lookback_minutes)))
    GROUP BY m.entity_name, lookback_minutes, m.run_no, mark
),

bounds AS (
    SELECT entity_name, lookback_minutes, run_id, mark,
        CASE WHEN NOT force_full
            THEN date_trunc('second', mark - to_minutes(lookback_minutes)) END AS bound
    FROM marks_before JOIN runs USING (run_no)
),

-- Run after run, with validation: one step per run and entity -------------------------------------

agenda AS (
    SELECT *, row_number() OVER (ORDER BY run_id, sync_order) AS step_no FROM runs, entities
),

sync_steps AS (
    SELECT origin, 0::BIGINT AS step_no, 'ok' AS status, NULL::TIMESTAMP AS since,
        NULL::BIGINT AS fetched, NULL::TIMESTAMP AS written,
        (SELECT last_modified_time_utc FROM sync_state WHERE entity_name = 'contacts')
            AS contact_mark,
        (SELECT last_modified_time_utc FROM sync_state WHERE entity_name = 'deals') AS deal_mark
    FROM unnest(['feed', 'pages']) AS origins(origin)
    UNION ALL
    SELECT origin, step_no, outcome,
        CASE WHEN outcome = 'ok' THEN since END,
        CASE WHEN outcome = 'ok' THEN fetched END,
        CASE WHEN outcome = 'ok' AND entity_name <> 'users' THEN latest END,
        coalesce(
            CASE WHEN outcome = 'ok' AND entity_name = 'contacts' THEN latest END, contact_mark),
        coalesce(CASE WHEN outcome = 'ok' AND entity_name = 'deals' THEN latest END, deal_mark)
    FROM (
        SELECT s.origin, s.step_no, s.entity_name, s.since, s.contact_mark, s.deal_mark,
            count(t.origin) AS fetched, max(t.modified_time_utc) AS latest,
            CASE
                WHEN any_value(s.after_failure) THEN 'skipped'
                WHEN bool_or(t.over_wide) OR count(b.origin) > 0 THEN 'error'
                ELSE 'ok'
            END AS outcome
        FROM (
            SELECT origin, agenda.step_no, run_id, entity_name, contact_mark, deal_mark,
                sync_order > 1 AND status <> 'ok' AS after_failure,
                CASE WHEN force_full THEN NULL
                     WHEN entity_name = 'contacts' THEN contact_mark
                     WHEN entity_name = 'deals' THEN deal_mark END - INTERVAL 5 MINUTE AS since
            FROM sync_steps JOIN agenda ON agenda.step_no = sync_steps.step_no + 1
        ) AS s
        LEFT JOIN broken_batches AS b
            ON b.origin = s.origin AND b.entity_name = s.entity_name AND b.run_id = s.run_id
        LEFT JOIN typed AS t
            ON t.origin = s.origin AND t.entity_name = s.entity_name AND t.run_id = s.run_id
            AND coalesce(t.modified_time_utc >= date_trunc('second', s.since), true)
        GROUP BY s.origin, s.step_no, s.entity_name, s.since, s.contact_mark, s.deal_mark
    )
),

synced_tables AS (
    SELECT origin, entity_name, record_id, owner_id, owner_name, created_time_utc,
        modified_time_utc, payload_json, last_synced_at_utc
    FROM (
        SELECT typed.*, started_at AS last_synced_at_utc
        FROM sync_steps JOIN agenda USING (step_no) JOIN typed USING (origin, entity_name, run_id)
        WHERE sync_steps.status = 'ok' AND entity_name <> 'users' AND record_id IS NOT NULL
            AND coalesce(modified_time_utc >= date_trunc('second', since), true)
        UNION ALL BY NAME
        SELECT * FROM stored, unnest(['feed', 'pages']) AS origins(origin)
    )
    QUALIFY row_number() OVER (
        PARTITION BY origin, entity_name, record_id ORDER BY run_id DESC NULLS LAST, arrival DESC
    ) = 1
)
