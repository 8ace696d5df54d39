-- Every inbound message scored by each valid stored naive Bayes model.
WITH checked AS (
    SELECT *,
           CASE
               WHEN num_classes <> 2 THEN 'num_classes'
               WHEN NOT coalesce(
                   (suffix(model_class, 'LogisticRegressionModel') AND logistic IS NOT NULL AND logistic.weights IS NOT NULL AND bayes IS NULL)
                   OR (suffix(model_class, 'NaiveBayesModel') AND bayes IS NOT NULL AND bayes.labels IS NOT NULL
                       AND bayes.pi IS NOT NULL AND bayes.theta IS NOT NULL AND logistic IS NULL), false) THEN 'class'
               WHEN NOT coalesce(num_features > 0 AND CASE
                   WHEN suffix(model_class, 'LogisticRegressionModel') THEN len(logistic.weights) = num_features
                   ELSE len(bayes.labels) = 2 AND len(bayes.pi) = 2 AND len(bayes.theta) = 2
                        AND list_bool_and(list_transform(bayes.theta, lambda r: coalesce(len(r) = num_features, false)))
               END, false) THEN 'length'
           END AS reason
    FROM stored_models
),
firsts AS (
    SELECT msg_id, text,
           row_number() OVER (PARTITION BY msg_id ORDER BY delivered_at ASC, text DESC NULLS LAST) AS rn
    FROM inbound_mails
),
docs AS (
    SELECT msg_id AS uri, text, string_split(text, ' ') AS parts FROM firsts WHERE rn = 1 AND text IS NOT NULL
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
models AS (
    SELECT * FROM checked WHERE reason IS NULL AND (suffix(model_class, 'NaiveBayesModel'))
),
counts AS (
    SELECT m.model_id, h.uri AS msg_id,
           ((((CASE WHEN h.uh >= 2147483648 THEN h.uh - 4294967296 ELSE h.uh END) % m.num_features) + m.num_features) % m.num_features)::INTEGER AS bucket,
           count(*) AS x
    FROM hashed h CROSS JOIN models m
    GROUP BY 1, 2, 3
),
sums AS (
    SELECT c.model_id, c.msg_id,
           sum(CASE WHEN m.logistic IS NOT NULL THEN m.logistic.weights[c.bucket + 1] * c.x END) AS lr_dot,
           sum(CASE WHEN m.bayes IS NOT NULL THEN m.bayes.theta[1][c.bucket + 1] * c.x END) AS nb_dot0,
           sum(CASE WHEN m.bayes IS NOT NULL THEN m.bayes.theta[2][c.bucket + 1] * c.x END) AS nb_dot1
    FROM counts c JOIN models m USING (model_id)
    GROUP BY 1, 2
),
pairs AS (
    SELECT m.*, d.uri AS msg_id FROM models m CROSS JOIN docs d
),
predicted AS (
    SELECT p.model_id, p.msg_id,
           CASE
               WHEN p.logistic IS NOT NULL THEN (
                   CASE WHEN p.logistic.threshold IS NULL
                        THEN 1.0 / (1.0 + exp(-(coalesce(s.lr_dot, 0.0) + coalesce(p.logistic.intercept, 0.0))))
                        WHEN 1.0 / (1.0 + exp(-(coalesce(s.lr_dot, 0.0) + coalesce(p.logistic.intercept, 0.0)))) > p.logistic.threshold THEN 1.0
                        ELSE 0.0 END)
               ELSE (
                   CASE WHEN p.bayes.pi[1] + coalesce(s.nb_dot0, 0.0) > p.bayes.pi[2] + coalesce(s.nb_dot1, 0.0) THEN p.bayes.labels[1]
                        WHEN p.bayes.pi[2] + coalesce(s.nb_dot1, 0.0) > p.bayes.pi[1] + coalesce(s.nb_dot0, 0.0) THEN p.bayes.labels[2]
                        ELSE 0.0 END)
           END::DOUBLE AS prediction
    FROM pairs p LEFT JOIN sums s USING (model_id, msg_id)
)
SELECT model_id, msg_id, prediction, CASE WHEN prediction = 1.0 THEN 'SPAM' ELSE 'HAM' END AS verdict FROM predicted
