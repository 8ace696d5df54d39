-- Distinct tokens and occurrences falling into each Java-hash bucket.
WITH ranked AS (
    SELECT uri, text,
           row_number() OVER (PARTITION BY uri ORDER BY modified_at DESC, scanned_at DESC, text DESC NULLS LAST) AS rn
    FROM mail_files
),
docs AS (
    SELECT uri, text, string_split(text, ' ') AS parts FROM ranked WHERE rn = 1 AND text IS NOT NULL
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
    SELECT *, ((((CASE WHEN uh >= 2147483648 THEN uh - 4294967296 ELSE uh END) % 200) + 200) % 200)::INTEGER AS bucket
    FROM hashed
)
SELECT bucket, count(DISTINCT token) AS n_tokens, count(*) AS n_occurrences FROM bucketed GROUP BY bucket
