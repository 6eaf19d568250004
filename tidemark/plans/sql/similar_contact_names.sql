-- DuckDB counts edits in bytes, so each pair's characters are first mapped to single bytes.
WITH pairs AS (
    SELECT a.record_id AS left_id, b.record_id AS right_id, a.account_id,
        regexp_extract_all(a.match_name, '(?s).') AS left_name,
        regexp_extract_all(b.match_name, '(?s).') AS right_name,
        list_sort(list_distinct(left_name || right_name)) AS alphabet
    FROM contacts AS a
    JOIN contacts AS b ON a.account_id = b.account_id AND a.record_id < b.record_id
    WHERE abs(length(a.match_name) - length(b.match_name)) <= 2
)
SELECT left_id, right_id, account_id,
    levenshtein(
        array_to_string([chr(list_position(alphabet, c)) FOR c IN left_name], ''),
        array_to_string([chr(list_position(alphabet, c)) FOR c IN right_name], '')
    )::INTEGER AS edit_distance
FROM pairs
WHERE edit_distance <= 2
