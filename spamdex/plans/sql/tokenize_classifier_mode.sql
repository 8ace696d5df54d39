-- Classifier tokens of every current mail: the raw text split at single spaces, trailing empties dropped.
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
)
SELECT uri, pos::INTEGER AS pos, token FROM tokens
