WITH all_events AS (
    SELECT * FROM (
        SELECT 'finished' AS side, * FROM event_log
        UNION ALL BY NAME
        SELECT DISTINCT 'running' AS side, * FROM live_events
    )
    WHERE trace_id IS NOT NULL AND activity IS NOT NULL
      AND start_ts IS NOT NULL AND end_ts IS NOT NULL
),
linked_events AS (
    SELECT *,
        row_number() OVER in_case AS position,
        lead(activity) OVER in_case AS next_activity,
        lead(start_ts) OVER in_case AS next_start,
        (epoch_us(end_ts) - epoch_us(start_ts)) // 1000000 AS step,
        coalesce((epoch_us(lead(start_ts) OVER in_case) - epoch_us(end_ts)) // 1000000, 0) AS gap,
        [
            coalesce(account_ref, 'nan'), coalesce(channel, 'nan'), coalesce(product, 'nan'),
            coalesce(urgency, 'nan'), coalesce(district, 'nan'),
            CASE is_vip WHEN true THEN 'True' WHEN false THEN 'False' ELSE 'nan' END
        ] AS labels
    FROM all_events
    WINDOW in_case AS (PARTITION BY side, trace_id ORDER BY event_order)
),
timed_events AS (
    SELECT *,
        count(*) OVER whole_case AS n,
        (sum(step + gap) OVER whole_case)::BIGINT AS total_duration,
        (sum(step + gap) OVER (whole_case ORDER BY position) - gap)::BIGINT AS elapsed
    FROM linked_events
    WINDOW whole_case AS (PARTITION BY side, trace_id)
),
finished AS (SELECT * FROM timed_events WHERE side = 'finished'),
running AS (SELECT * FROM timed_events WHERE side = 'running'),
cases AS (
    SELECT trace_id, count(*) AS n, any_value(total_duration) AS total_duration,
        list(activity ORDER BY position) AS activities,
        first(account_ref ORDER BY position) AS account_ref
    FROM finished
    GROUP BY trace_id
),
graded_cases AS (
    SELECT *, median(total_duration::DOUBLE) OVER () AS sla,
        CASE WHEN total_duration > sla AND total_duration < 1.5 * sla THEN 1
             WHEN total_duration > 1.5 * sla AND total_duration < 2 * sla THEN 2
             WHEN total_duration > 2 * sla THEN 3 ELSE 0 END AS risk
    FROM cases
),
agreement AS (SELECT any_value(sla) AS sla FROM graded_cases),
drawn_cases AS (
    SELECT *,
        1 + ('0x' || md5('cut:42:' || trace_id)[:15])::BIGINT % greatest(n - 1, 1) AS k,
        CASE WHEN row_number() OVER (ORDER BY md5('split:42:' || trace_id))
                  <= (count(*) OVER () + 4) // 5
             THEN 'test' ELSE 'train' END AS split
    FROM cases
),
event_labels AS (
    SELECT side, trace_id, event_order, position, received_at,
        unnest(range(7)) AS place,
        unnest(['activity', 'account_ref', 'channel', 'product', 'urgency', 'district', 'is_vip'])
            AS field,
        unnest([activity] || labels) AS label
    FROM timed_events
),
vocabulary AS (
    SELECT field, label, count(*) AS frequency,
        row_number() OVER (
            PARTITION BY field
            ORDER BY CASE WHEN field <> 'activity' THEN count(*) END DESC, min(event_order)
        )::INT AS code
    FROM event_labels
    WHERE side = 'finished'
    GROUP BY field, label
),
coded_events AS (
    SELECT finished.*, codes[1] AS code, codes[2:] AS features
    FROM finished JOIN (
        SELECT event_order, list(code ORDER BY place) AS codes
        FROM event_labels JOIN vocabulary USING (field, label)
        WHERE side = 'finished'
        GROUP BY event_order
    ) USING (event_order)
),
coded_cases AS (
    SELECT trace_id, list(code ORDER BY position) AS codes,
        first(features ORDER BY position) AS features,
        list(step ORDER BY position) AS steps, list(gap ORDER BY position) AS gaps,
        max(count(*)) OVER () AS max_length
    FROM coded_events
    GROUP BY trace_id
),
saved_vocabulary AS (
    SELECT 'activity' AS field, activity AS label, code::INT AS code FROM saved_activities
    UNION ALL
    SELECT attr_name, attr_label, code::INT FROM saved_attributes
),
saved_names AS (SELECT map(list(code), list(activity)) AS name_by_code FROM saved_activities),
-- Each case in the saved codes. An unknown activity is null in its path.
saved_cases AS (
    SELECT side, trace_id,
        list(code ORDER BY position) FILTER (field = 'activity') AS path,
        list(coalesce(code, -1) ORDER BY place) FILTER (field <> 'activity' AND position = 1)
            AS input_2
    FROM event_labels LEFT JOIN saved_vocabulary USING (field, label)
    GROUP BY side, trace_id
),
running_inputs AS (
    SELECT trace_id, n, activity AS last_activity, elapsed, input_2,
        [code FOR code IN path IF code IS NOT NULL] AS known,
        list_resize(known[-12:], 12, 0) AS input_1
    FROM running JOIN saved_cases USING (side, trace_id)
    WHERE position = n
),
matched_times AS (
    SELECT s.*, e.elapsed, c.total_duration, c.sla, c.risk,
        predicted_remaining - (c.total_duration - elapsed) AS error,
        elapsed + predicted_remaining AS predicted_total,
        CASE WHEN predicted_total > sla AND predicted_total < 1.5 * sla THEN 1
             WHEN predicted_total > 1.5 * sla AND predicted_total < 2 * sla THEN 2
             WHEN predicted_total > 2 * sla THEN 3 ELSE 0 END AS risk_predicted
    FROM (SELECT DISTINCT * FROM time_scores WHERE isfinite(predicted_remaining)) s
    JOIN finished e ON e.trace_id = s.trace_id AND e.position = s.prefix_len
    JOIN graded_cases c ON c.trace_id = s.trace_id
),
usable_suffixes AS (
    SELECT s.*,
        [(list_position(slot, list_max(slot)) - 1)::INT FOR slot IN probs] AS predicted_codes,
        [name_by_code[code] FOR code IN predicted_codes IF name_by_code[code] IS NOT NULL]
            AS predicted_sequence
    FROM (SELECT DISTINCT ON (score_id) * FROM suffix_scores) s, saved_names
    WHERE len(probs) = 12 AND 12 = len(
        [slot FOR slot IN probs IF len(slot) = 30 AND len([p FOR p IN slot IF isfinite(p)]) = 30]
    )
),
suffix_points AS (
    SELECT trace_id, prefix_len,
        list_resize([code FOR code IN path[prefix_len + 1:] IF code IS NOT NULL], 12, 0)
            AS true_codes
    FROM (SELECT DISTINCT trace_id, prefix_len FROM suffix_scores) JOIN saved_cases USING (trace_id)
    WHERE side = 'finished' AND prefix_len BETWEEN 1 AND len(path)
),
suffix_positions AS (
    SELECT score_id, model_version, position::INT AS position,
        true_codes[position] AS true_code, predicted_codes[position] AS predicted_code,
        probs[position][true_codes[position] + 1]::DOUBLE AS chance,
        list_max(probs[position])::DOUBLE AS confidence
    FROM usable_suffixes JOIN suffix_points USING (trace_id, prefix_len), range(1, 13) t(position)
),
request_lists AS (
    SELECT request_id, received_at, caller,
        CASE WHEN json_valid(payload) THEN [
            {'a': json_extract(item, '$.input_1[*]'), 'b': json_extract(item, '$.input_2[*]')}
            FOR item IN json_extract(payload, '$.instances[*]')
        ] ELSE [] END AS items
    FROM (SELECT DISTINCT * FROM scoring_requests)
),
requests AS (
    SELECT *, len(items) > 0 AND len(items) = len([
        item FOR item IN items
        IF len(item.a) = 12 AND len(item.b) = 6
           AND len([v FOR v IN item.a IF v::TEXT SIMILAR TO '[12]?\d']) = 12
           AND len([
               v FOR v IN item.b
               IF v::TEXT SIMILAR TO '-?\d+' AND try_cast(v::TEXT AS INT) IS NOT NULL
           ]) = 6
    ]) AS is_valid
    FROM request_lists
),
instances AS (
    SELECT request_id, instance_no::INT AS instance_no,
        [v::TEXT::INT FOR v IN item.a] AS input_1, [v::TEXT::INT FOR v IN item.b] AS input_2
    FROM (
        SELECT request_id, generate_subscripts(items, 1) AS instance_no, unnest(items) AS item
        FROM requests WHERE is_valid
    )
),
csv_fields AS (
    SELECT *,
        regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*"|[^",]*)', 1) AS raw,
        len(raw) = 15 AND array_to_string(raw, ',') = line_text AS well_formed,
        [
            CASE WHEN v NOT IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None')
                 THEN v END
            FOR v IN [if(r LIKE '"%', replace(r[2:-2], '""', '"'), r) FOR r IN raw]
        ] AS f
    FROM log_file_lines
    WHERE line_text <> '' AND NOT starts_with(line_text, 'index,')
),
csv_lines AS (
    SELECT *,
        [
            CASE WHEN v SIMILAR TO '\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d'
                                   || '(\.\d{1,6})?(Z|[+-]\d\d:\d\d)?'
                 THEN try_cast(regexp_replace(v, '(Z|[+-]\d\d:\d\d)$', '') AS TIMESTAMP)
                      - to_minutes(
                          (v[-5:-4]::INT * 60 + v[-2:]::INT) * if(v[-6] = '+', 1, -1))
            END
            FOR v IN [
                if(t SIMILAR TO '.*[+-]\d\d:\d\d', t, rtrim(t, 'Z') || '+00:00') FOR t IN f[5:6]
            ]
        ] AS times,
        CASE WHEN NOT well_formed THEN 'malformed' WHEN f[3] IS NULL THEN 'no_trace_id'
             WHEN f[4] IS NULL THEN 'no_activity' WHEN times[1] IS NULL THEN 'bad_start'
             WHEN times[2] IS NULL THEN 'bad_end' END AS reason
    FROM csv_fields
),
csv_events AS (
    SELECT file_name,
        row_number() OVER (PARTITION BY f[3] ORDER BY file_name, line_no)::INT AS position,
        CASE WHEN f[1] SIMILAR TO '[+-]?\d+' THEN try_cast(f[1] AS BIGINT) END AS source_index,
        f[2] AS event_id, f[3] AS trace_id, f[4] AS activity,
        times[1] AS start_ts, times[2] AS end_ts,
        CASE WHEN f[7] SIMILAR TO '[+-]?\d+' THEN try_cast(f[7] AS BIGINT) END AS duration,
        f[8] AS variant_id, f[9] AS account_ref, f[10] AS channel, f[11] AS product,
        f[12] AS urgency, f[13] AS district,
        CASE lower(f[14]) WHEN 'true' THEN true WHEN 'false' THEN false END AS is_vip,
        CASE WHEN f[15] SIMILAR TO '[-+.\deE]+' THEN try_cast(f[15] AS DOUBLE) END AS step_cost
    FROM csv_lines
    WHERE reason IS NULL
),
updated_log AS (
    SELECT * EXCLUDE (issued_at, is_delete) FROM (
        SELECT DISTINCT ON (event_order) *
        FROM (SELECT * FROM event_log UNION ALL BY NAME SELECT * FROM log_updates)
        ORDER BY event_order, update_id DESC NULLS LAST
    )
    WHERE is_delete IS NOT TRUE
)
