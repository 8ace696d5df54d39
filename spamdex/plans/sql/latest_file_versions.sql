-- Current version of each corpus file: latest modified_at, then scanned_at, then greatest text.
WITH ranked AS (
    SELECT *,
           row_number() OVER (PARTITION BY uri ORDER BY modified_at DESC, scanned_at DESC, text DESC NULLS LAST) AS rn,
           count(*) OVER (PARTITION BY uri) AS n_rows
    FROM mail_files
)
SELECT uri, corpus, mailbox, text, size_bytes, modified_at, scanned_at, n_rows
FROM ranked
WHERE rn = 1
