-- Byte-identical current texts held by at least two files.
WITH ranked AS (
    SELECT uri, corpus, mailbox, text,
           row_number() OVER (PARTITION BY uri ORDER BY modified_at DESC, scanned_at DESC, text DESC NULLS LAST) AS rn
    FROM mail_files
),
docs AS (
    SELECT uri, corpus, mailbox, text, CASE WHEN contains(uri, 'spm') THEN 1.0 ELSE 0.0 END AS label
    FROM ranked WHERE rn = 1 AND text IS NOT NULL
)
SELECT md5(text) AS text_md5, count(DISTINCT uri) AS n_uris, list_sort(list(DISTINCT uri)) AS uris FROM docs GROUP BY text HAVING count(DISTINCT uri) >= 2
