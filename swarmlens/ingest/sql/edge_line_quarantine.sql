SELECT path, line,
       CASE WHEN field_count < 3 THEN 'too_few_fields' WHEN src IS NULL THEN 'bad_src'
            WHEN dst IS NULL THEN 'bad_dst' ELSE 'bad_weight' END AS reason,
       count(*) AS copies
FROM parsed_lines WHERE src IS NULL OR dst IS NULL OR weight IS NULL GROUP BY ALL
