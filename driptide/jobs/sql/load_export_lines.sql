WITH shaped AS (
    SELECT line_id, file_name,
           coalesce(raw_line, '') = '' OR starts_with(raw_line, 'subject_id,') AS is_skipped,
           regexp_full_match(raw_line || ',', '(("([^"\r\n]|"")*"|[^",\r\n]*),){12}') AS has_shape,
           [nullif(if(field LIKE '"%', replace(field[2:-2], '""', '"'), field), '')
            FOR field IN regexp_extract_all(raw_line || ',', '("(?:[^"]|"")*"|[^",]*),', 1)] AS f
    FROM input_export_lines
), checked AS (
    SELECT *,
           [regexp_full_match(x, '[+-]?\d+') AND try_cast(x AS BIGINT) IS NOT NULL
            FOR x IN [f[1], f[2], f[3], f[6]] IF x IS NOT NULL]
           || [coalesce(strftime(try_strptime(x, '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d %H:%M:%S') = x
                        AND x >= '0001', false)
               FOR x IN [f[4], f[5]] IF x IS NOT NULL]
           || [regexp_full_match(x, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
               AND coalesce(isfinite(try_cast(x AS DOUBLE)), false)
               FOR x IN [f[7], f[9]] IF x IS NOT NULL] AS readable,
           CASE WHEN is_skipped THEN 'skipped'
                WHEN NOT has_shape THEN 'bad_shape'
                WHEN list_contains(readable, false) THEN 'bad_value'
                ELSE 'ok' END AS line_status
    FROM shaped
)
SELECT line_id, file_name, line_status,
       v[1]::BIGINT AS subject_id, v[2]::BIGINT AS hadm_id, v[3]::BIGINT AS stay_id,
       v[4]::TIMESTAMP AS starttime, v[5]::TIMESTAMP AS endtime, v[6]::BIGINT AS itemid,
       v[7]::DOUBLE AS amount, v[8] AS amountuom, v[9]::DOUBLE AS rate, v[10] AS rateuom,
       v[11] AS ordercategoryname, v[12] AS ordercategorydescription
FROM (SELECT *, if(line_status = 'ok', f, NULL) AS v FROM checked)
