-- The narrowest type of each column of each upload.
WITH lines AS (
    SELECT DISTINCT
        upload_id,
        line_no,
        [
            if(field LIKE '"%', replace(field[2:-2], '""', '"'), field)
            FOR field IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,"]*),', 1)
        ] AS fields
    FROM upload_lines
    WHERE line_text != '' AND regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^,"]*),)*')
),
headings AS (
    SELECT
        upload_id,
        len(fields) AS width,
        generate_subscripts(fields, 1)::INTEGER AS position,
        unnest(fields) AS heading
    FROM lines
    WHERE line_no = 1
),
entries AS (
    SELECT
        upload_id,
        line_no,
        position,
        if(
            fields[position] IN ('', 'NA', 'N/A', 'NaN', 'null', 'NULL'), NULL, fields[position]
        ) AS value
    FROM lines JOIN headings USING (upload_id)
    WHERE line_no != 1 AND len(fields) = width
)
SELECT
    upload_id,
    position,
    heading,
    CASE
        WHEN NOT bool_and(regexp_full_match(value, ' *-?[0-9]+(\.[0-9]+)? *')) THEN 'string'
        WHEN bool_and(regexp_full_match(value, ' *-?[0-9]{1,18} *'))
            AND count(value) = count(line_no) THEN 'bigint'
        ELSE 'double'
    END AS inferred_type,
    count(value) AS n_values,
    count(line_no) - count(value) AS n_missing
FROM headings LEFT JOIN entries USING (upload_id, position)
GROUP BY upload_id, position, heading
