WITH c AS (SELECT file_path, line_no,
                  regexp_replace(regexp_replace(value, '^\x{FEFF}', ''), '\r$', '') AS v FROM chat_archive_lines)
SELECT file_path, line_no, v FROM c WHERE NOT regexp_full_match(v, '[ \t]*')
