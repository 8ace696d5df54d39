-- Reproducible 70/30 split of the current mails by md5 of '42:' + uri.
WITH ranked AS (
    SELECT uri, text,
           row_number() OVER (PARTITION BY uri ORDER BY modified_at DESC, scanned_at DESC, text DESC NULLS LAST) AS rn
    FROM mail_files
)
SELECT uri, CASE WHEN ('0x' || substr(md5('42:' || uri), 1, 8))::BIGINT % 100 < 70 THEN 'train' ELSE 'test' END AS split
FROM ranked
WHERE rn = 1 AND text IS NOT NULL
