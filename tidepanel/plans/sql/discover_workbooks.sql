SELECT file_path,
       string_split(file_path, '/')[-1] AS file_name,
       CASE WHEN NOT ends_with(file_name, '.xlsx') THEN 'extension'
            WHEN regexp_matches(file_path, '(?s)N.*/') THEN 'directory'
            WHEN NOT starts_with(file_name, 'LT') THEN 'prefix'
            ELSE 'selected'
       END AS verdict,
       octet_length(file_bytes) AS size_bytes
FROM workbooks
