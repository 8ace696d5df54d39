-- Held-out accuracy of naive Bayes for each smoothing strength 0.25, 0.5, 1, 2, 4.
WITH ranked AS (
    SELECT uri, text,
           row_number() OVER (PARTITION BY uri ORDER BY modified_at DESC, scanned_at DESC, text DESC NULLS LAST) AS rn
    FROM mail_files
),
corpus AS (
    SELECT uri, text,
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
lambdas AS (
    SELECT unnest([0.25, 0.5, 1.0, 2.0, 4.0])::DOUBLE AS lam
),
train_docs AS (
    SELECT uri, label FROM corpus WHERE split = 'train'
),
classes AS (
    SELECT label, count(*) AS n_c FROM train_docs GROUP BY label
),
n_all AS (
    SELECT sum(n_c) AS n, count(*) AS c, CASE WHEN count(*) = 1 THEN min(label) END AS only_label FROM classes
),
sums AS (
    SELECT d.label, b.bucket, count(*) AS t FROM bucketed b JOIN train_docs d USING (uri) GROUP BY d.label, b.bucket
),
totals AS (
    SELECT label, sum(t) AS total FROM sums GROUP BY label
),
grid AS (
    SELECT label, unnest(range(200))::INTEGER AS bucket FROM classes
),
model AS (
    SELECT l.lam, g.label, g.bucket,
           ln(c.n_c + l.lam) - ln(n.n + n.c * l.lam) AS log_prior,
           ln(coalesce(s.t, 0) + l.lam) - ln(coalesce(tt.total, 0) + 200 * l.lam) AS log_likelihood
    FROM grid g
    JOIN classes c USING (label)
    CROSS JOIN n_all n
    CROSS JOIN lambdas l
    LEFT JOIN sums s USING (label, bucket)
    LEFT JOIN totals tt USING (label)
),
weights AS (
    SELECT lam, bucket,
           max(log_likelihood) FILTER (WHERE label = 1.0) - max(log_likelihood) FILTER (WHERE label = 0.0) AS w
    FROM model GROUP BY lam, bucket
),
intercept AS (
    SELECT lam, max(log_prior) FILTER (WHERE label = 1.0) - max(log_prior) FILTER (WHERE label = 0.0) AS b
    FROM model GROUP BY lam
),
test_docs AS (
    SELECT d.uri, d.label, l.lam FROM docs d CROSS JOIN lambdas l WHERE d.split = 'test'
),
scored AS (
    SELECT t.lam, t.uri, t.label, sum(w.w) AS s
    FROM test_docs t LEFT JOIN bucketed b ON b.uri = t.uri LEFT JOIN weights w ON w.lam = t.lam AND w.bucket = b.bucket
    GROUP BY t.lam, t.uri, t.label
),
predicted AS (
    SELECT s.lam, s.label,
           CASE WHEN n.only_label IS NOT NULL THEN n.only_label
                WHEN i.b + coalesce(s.s, 0.0) > 0 THEN 1.0 ELSE 0.0 END AS prediction
    FROM scored s JOIN intercept i USING (lam) CROSS JOIN n_all n
)
SELECT l.lam AS lambda, count(p.label) FILTER (WHERE p.prediction = p.label) AS n_correct, count(p.label) AS n_total,
       CASE WHEN count(p.label) > 0 THEN (count(p.label) FILTER (WHERE p.prediction = p.label))::DOUBLE / count(p.label) END AS accuracy
FROM lambdas l LEFT JOIN predicted p ON p.lam = l.lam
GROUP BY l.lam
