-- Documents, tokens, distinct words and tokens per document of each corpus.
WITH ranked AS (
    SELECT uri, corpus, mailbox, text,
           row_number() OVER (PARTITION BY uri ORDER BY modified_at DESC, scanned_at DESC, text DESC NULLS LAST) AS rn
    FROM mail_files
),
docs AS (
    SELECT uri, corpus, mailbox, text, string_split(replace(text, chr(10), ' '), ' ') AS parts
    FROM ranked
    WHERE rn = 1 AND text IS NOT NULL
),
exploded AS (
    SELECT uri, corpus, text, unnest(parts) AS word, unnest(range(len(parts))) AS pos
    FROM docs
),
last_word AS (
    SELECT uri, max(pos) FILTER (WHERE word <> '') AS last_pos FROM exploded GROUP BY uri
),
tokens AS (
    SELECT e.uri, e.corpus, e.pos, e.word
    FROM exploded e JOIN last_word l USING (uri)
    WHERE e.pos <= coalesce(l.last_pos, CASE WHEN e.text = '' THEN 0 ELSE -1 END)
),
per_doc AS (
    SELECT d.corpus, d.uri, count(t.pos) AS n_tok
    FROM docs d LEFT JOIN tokens t USING (uri)
    GROUP BY d.corpus, d.uri
),
words AS (
    SELECT corpus, count(DISTINCT word) AS n_words FROM tokens GROUP BY corpus
)
SELECT p.corpus, count(*) AS n_docs, sum(n_tok)::BIGINT AS n_tokens, coalesce(w.n_words, 0) AS n_words,
       min(n_tok) AS min_tokens, max(n_tok) AS max_tokens, avg(n_tok)::DOUBLE AS mean_tokens
FROM per_doc p LEFT JOIN words w USING (corpus)
GROUP BY p.corpus, w.n_words
