-- First failing check of every scanned row, counted per reason.
WITH checked AS (
    SELECT uri,
           CASE
               WHEN text IS NULL THEN 'null_text'
               WHEN size_bytes <> octet_length(encode(text)) THEN 'size_mismatch'
               WHEN regexp_full_match(text, '[ \t\r\n]*') THEN 'blank'
               WHEN NOT suffix(uri, '.txt') THEN 'not_txt'
               ELSE 'ok'
           END AS reason
    FROM mail_files
)
SELECT reason, count(*) AS n_rows, count(DISTINCT uri) AS n_uris FROM checked GROUP BY reason
