-- Five-fold cross-validated accuracy of naive Bayes (folds by md5 of '42:' + uri).
WITH ranked AS (
    SELECT uri, text,
           row_number() OVER (PARTITION BY uri ORDER BY modified_at DESC, scanned_at DESC, text DESC NULLS LAST) AS rn
    FROM mail_files
),
corpus AS (
    SELECT uri, text,
           CASE WHEN contains(uri, 'spm') THEN 1.0 ELSE 0.0 END AS label,
           (('0x' || substr(md5('42:' || uri), 1, 8))::BIGINT % 5)::INTEGER AS fold
    FROM ranked WHERE rn = 1 AND text IS NOT NULL
),
docs AS (
    SELECT uri, text, label, fold, 'doc' AS kind, NULL::BIGINT AS msg_id, string_split(text, ' ') AS parts FROM corpus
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
folds AS (
    SELECT unnest(range(5))::INTEGER AS k
),
train_docs AS (
    SELECT f.k, d.uri, d.label FROM docs d JOIN folds f ON d.fold <> f.k
),
classes AS (
    SELECT k, label, count(*) AS n_c FROM train_docs GROUP BY k, label
),
n_all AS (
    SELECT k, sum(n_c) AS n, count(*) AS c, CASE WHEN count(*) = 1 THEN min(label) END AS only_label FROM classes GROUP BY k
),
sums AS (
    SELECT d.k, d.label, b.bucket, count(*) AS t FROM bucketed b JOIN train_docs d USING (uri) GROUP BY 1, 2, 3
),
totals AS (
    SELECT k, label, sum(t) AS total FROM sums GROUP BY k, label
),
grid AS (
    SELECT k, label, unnest(range(200))::INTEGER AS bucket FROM classes
),
model AS (
    SELECT g.k, g.label, g.bucket,
           ln(c.n_c + 1) - ln(n.n + 2) AS log_prior,
           ln(coalesce(s.t, 0) + 1) - ln(coalesce(tt.total, 0) + 200) AS log_likelihood
    FROM grid g
    JOIN classes c USING (k, label)
    JOIN n_all n USING (k)
    LEFT JOIN sums s USING (k, label, bucket)
    LEFT JOIN totals tt USING (k, label)
),
weights AS (
    SELECT k, bucket,
           max(log_likelihood) FILTER (WHERE label = 1.0) - max(log_likelihood) FILTER (WHERE label = 0.0) AS w
    FROM model GROUP BY k, bucket
),
intercept AS (
    SELECT k, max(log_prior) FILTER (WHERE label = 1.0) - max(log_prior) FILTER (WHERE label = 0.0) AS b
    FROM model GROUP BY k
),
scored AS (
    SELECT d.fold AS k, d.uri, d.label, sum(w.w) AS s
    FROM docs d LEFT JOIN bucketed b ON b.uri = d.uri LEFT JOIN weights w ON w.k = d.fold AND w.bucket = b.bucket
    GROUP BY d.fold, d.uri, d.label
),
predicted AS (
    SELECT s.k, s.label,
           CASE WHEN n.only_label IS NOT NULL THEN n.only_label
                WHEN i.b + coalesce(s.s, 0.0) > 0 THEN 1.0 ELSE 0.0 END AS prediction
    FROM scored s LEFT JOIN intercept i USING (k) LEFT JOIN n_all n USING (k)
)
SELECT f.k AS fold, count(p.label) FILTER (WHERE p.prediction = p.label) AS n_correct, count(p.label) AS n_total,
       CASE WHEN count(p.label) > 0 THEN (count(p.label) FILTER (WHERE p.prediction = p.label))::DOUBLE / count(p.label) END AS accuracy
FROM folds f LEFT JOIN predicted p ON p.k = f.k
GROUP BY f.k
