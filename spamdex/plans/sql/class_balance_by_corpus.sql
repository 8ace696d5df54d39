-- Spam and ham documents of each corpus under the path label.
WITH ranked AS (
    SELECT uri, corpus, mailbox, text,
           row_number() OVER (PARTITION BY uri ORDER BY modified_at DESC, scanned_at DESC, text DESC NULLS LAST) AS rn
    FROM mail_files
),
docs AS (
    SELECT uri, corpus, mailbox, text, CASE WHEN contains(uri, 'spm') THEN 1.0 ELSE 0.0 END AS label
    FROM ranked WHERE rn = 1 AND text IS NOT NULL
)
SELECT corpus, count(*) AS n_docs, count(*) FILTER (WHERE label = 1.0) AS n_spam, count(*) FILTER (WHERE label = 0.0) AS n_ham FROM docs GROUP BY corpus
