WITH spellings AS (
    SELECT split_part(line_text, ',', 2) AS date_text, trim(date_text, ' ') AS day,
           count(*) AS lines
    FROM fx_rate_lines
    WHERE len(string_split(line_text, ',')) = 4
    GROUP BY ALL
)
SELECT date_text,
       CASE WHEN day LIKE '0000%' THEN NULL
            WHEN regexp_full_match(day, '[0-9]{8}')
                 THEN try_strptime(day, '%Y%m%d')
            WHEN regexp_full_match(day, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
                 THEN try_strptime(day, '%Y-%m-%d')
            WHEN regexp_full_match(day, '[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}')
                 THEN try_strptime(day, '%Y/%m/%d')
       END::DATE AS rate_date,
       lines
FROM spellings
