-- First failing check of every stored model's metadata against its parameters.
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
)
SELECT model_id, reason IS NULL AS valid, reason FROM checked
