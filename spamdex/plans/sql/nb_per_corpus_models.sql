-- Naive Bayes (smoothing 1) fitted separately on each corpus's train side.
WITH ranked AS (
    SELECT uri, corpus, text,
           row_number() OVER (PARTITION BY uri ORDER BY modified_at DESC, scanned_at DESC, text DESC NULLS LAST) AS rn
    FROM mail_files
),
corpus AS (
    SELECT uri, corpus, text,
           CASE WHEN contains(uri, 'spm') THEN 1.0 ELSE 0.0 END AS label,
           CASE WHEN ('0x' || substr(md5('42:' || uri), 1, 8))::BIGINT % 100 < 70 THEN 'train' ELSE 'test' END AS split
    FROM ranked WHERE rn = 1 AND text IS NOT NULL
),
docs AS (
    SELECT uri, text, label, split, 'doc' AS kind, NULL::BIGINT AS msg_id, string_split(text, ' ') AS parts FROM corpus
),
exploded AS (
    SELECT uri, text, unnest(parts) AS token, unnest(range(len(parts))) AS pos FROM docs
),
last_token AS (
    SELECT uri, max(pos) FILTER (WHERE token <> '') AS last_pos FROM exploded GROUP BY uri
),
tokens AS (
    SELECT e.uri, e.pos, e.token
    FROM exploded e JOIN last_token l USING (uri)
    WHERE e.pos <= coalesce(l.last_pos, CASE WHEN e.text = '' THEN 0 ELSE -1 END)
),
hashed AS (
    SELECT *,
           list_reduce(
               list_prepend(0::BIGINT, list_transform(list_filter(string_split(token, ''), lambda c: c <> ''), lambda c: unicode(c)::BIGINT)),
               lambda h, u: CASE WHEN u > 65535
                   THEN ((h * 31 + (55296 + ((u - 65536) >> 10))) % 4294967296 * 31 + (56320 + ((u - 65536) & 1023))) % 4294967296
                   ELSE (h * 31 + u) % 4294967296 END
           ) AS uh
    FROM tokens
),
bucketed AS (
    SELECT uri, ((((CASE WHEN uh >= 2147483648 THEN uh - 4294967296 ELSE uh END) % 200) + 200) % 200)::INTEGER AS bucket
    FROM hashed
),
train_docs AS (
    SELECT uri, corpus, label FROM corpus WHERE split = 'train'
),
classes AS (
    SELECT corpus, label, count(*) AS n_c FROM train_docs GROUP BY corpus, label
),
n_all AS (
    SELECT corpus, sum(n_c) AS n, count(*) AS c FROM classes GROUP BY corpus
),
sums AS (
    SELECT d.corpus, d.label, b.bucket, count(*) AS t FROM bucketed b JOIN train_docs d USING (uri) GROUP BY 1, 2, 3
),
totals AS (
    SELECT corpus, label, sum(t) AS total FROM sums GROUP BY corpus, label
),
grid AS (
    SELECT corpus, label, unnest(range(200))::INTEGER AS bucket FROM classes
)
SELECT g.corpus, g.label::DOUBLE AS label, g.bucket,
       ln(c.n_c + 1) - ln(n.n + n.c) AS log_prior,
       ln(coalesce(s.t, 0) + 1) - ln(coalesce(tt.total, 0) + 200) AS log_likelihood
FROM grid g
JOIN classes c USING (corpus, label)
JOIN n_all n USING (corpus)
LEFT JOIN sums s USING (corpus, label, bucket)
LEFT JOIN totals tt USING (corpus, label)
