"""DuckDB SQL for the model evaluation metrics, run against views named after the input tables."""

_PREDICTIONS = """
SELECT s.* EXCLUDE (scores), predicted_class, confidence, coalesce(true_probability, 0) AS chance
FROM model_scores s LEFT JOIN (
    SELECT score_id, first(class_name ORDER BY probability DESC, class_name) AS predicted_class,
           max(probability) AS confidence,
           max(probability) FILTER (class_name = true_class) AS true_probability
    FROM (SELECT score_id, true_class, unnest(scores, recursive := true) FROM model_scores)
    WHERE class_name IS NOT NULL AND NOT isnan(probability)
    GROUP BY score_id
) USING (score_id)
"""

_WITH_CLASSES = f"""
WITH held_out AS (
    SELECT * FROM ({_PREDICTIONS})
    WHERE fold IS NULL AND true_class IS NOT NULL AND predicted_class IS NOT NULL
), names AS (
    SELECT run_name, model_name, true_class AS class_name FROM held_out
    UNION SELECT run_name, model_name, predicted_class FROM held_out
), classes AS (
    SELECT run_name, model_name, class_name,
           count(*) FILTER (true_class = class_name) AS support,
           count(*) FILTER (predicted_class = class_name) AS predicted,
           count(*) FILTER (true_class = class_name AND predicted_class = class_name) AS hits,
           if(hits = 0, 0, hits / predicted) AS precision,
           if(hits = 0, 0, hits / support) AS recall,
           if(hits = 0, 0, 2 / (predicted / hits + support / hits)) AS f1
    FROM names JOIN held_out USING (run_name, model_name)
    GROUP BY run_name, model_name, class_name
)
"""

PREDICT_CONFIDENCE = f"""
SELECT score_id, predicted_class, confidence, predicted_class = true_class AS correct
FROM ({_PREDICTIONS})
"""

METRICS_SUMMARY = f"""
{_WITH_CLASSES}
SELECT run_name, model_name, count(*) AS n,
       avg((true_class = predicted_class)::INTEGER) AS accuracy, avg(f1) AS f1_weighted,
       avg(-ln(greatest(chance, 1e-15))) AS log_loss
FROM held_out JOIN classes USING (run_name, model_name)
WHERE class_name = true_class
GROUP BY run_name, model_name
"""

CLASS_REPORT = f"""
{_WITH_CLASSES}
SELECT run_name, model_name, 'class' AS row_kind, class_name, precision, recall, f1, support
FROM classes
UNION ALL
SELECT run_name, model_name, 'average', 'macro avg', avg(precision), avg(recall), avg(f1),
       sum(support)::BIGINT
FROM classes GROUP BY run_name, model_name
UNION ALL
SELECT run_name, model_name, 'average', 'weighted avg', sum(precision * support) / sum(support),
       sum(recall * support) / sum(support), sum(f1 * support) / sum(support), sum(support)::BIGINT
FROM classes GROUP BY run_name, model_name
"""

CONFUSION_MATRIX = f"""
{_WITH_CLASSES}
SELECT run_name, model_name, t.class_name AS true_class, p.class_name AS predicted_class,
       (SELECT count(*) FROM held_out h
        WHERE h.run_name = t.run_name AND h.model_name = t.model_name
          AND h.true_class = t.class_name AND h.predicted_class = p.class_name) AS row_count
FROM names t JOIN names p USING (run_name, model_name)
"""

SELECT_BEST_MODEL = f"""
WITH folds AS (
    SELECT run_name, model_name, candidate, avg((true_class = predicted_class)::INTEGER) AS accuracy
    FROM ({_PREDICTIONS})
    WHERE COLUMNS(['candidate', 'fold', 'true_class', 'predicted_class']) IS NOT NULL
    GROUP BY run_name, model_name, candidate, fold
), candidates AS (
    SELECT run_name, model_name, candidate, count(*)::INTEGER AS folds,
           avg(accuracy) AS mean_accuracy, stddev_pop(accuracy) AS std_accuracy,
           max(avg(accuracy)) OVER (PARTITION BY run_name, model_name) AS highest
    FROM folds GROUP BY run_name, model_name, candidate
)
SELECT * EXCLUDE (highest), row_number() OVER (
    PARTITION BY run_name, model_name
    ORDER BY highest - mean_accuracy > 1e-12,
             CASE candidate WHEN 'Random Forest' THEN 1 WHEN 'Gradient Boosting' THEN 2
                            WHEN 'Logistic Regression' THEN 3 ELSE 4 END,
             candidate
) = 1 AS is_best
FROM candidates
"""
