WITH headers AS (
    SELECT source_file, unnest(names) AS header_name, unnest(range(1, len(names) + 1)) AS column_position
    FROM (SELECT source_file, string_split(header_line, ',') AS names FROM trip_csv_files)
),
cells AS (SELECT headers.*, cells[column_position] AS cell FROM headers LEFT JOIN ${csv_data_lines} USING (source_file))
SELECT source_file, column_position, header_name,
       lower(regexp_replace(regexp_replace(header_name, '([a-z0-9])([A-Z])', '\1_\2', 'g'),
                            '([A-Z])([A-Z][a-z])', '\1_\2', 'g')) AS column_name,
       CASE count(cell)
           WHEN 0 THEN 'text'
           WHEN count_if(regexp_full_match(cell, '-?[0-9]+') AND TRY_CAST(cell AS BIGINT) IS NOT NULL) THEN 'integer'
           WHEN count_if(regexp_full_match(cell, '-?([0-9]+[.]?[0-9]*|[.][0-9]+)')) THEN 'float'
           WHEN count_if(strftime(try_strptime(cell, '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d %H:%M:%S') = cell
                         AND cell >= '0001') THEN 'timestamp'
           ELSE 'text'
       END AS inferred_type,
       count(cell) AS non_null_count
FROM cells
GROUP BY source_file, column_position, header_name
