-- Customers and flags gained and lost from each run's predecessor to the run.
WITH pairs AS (
    SELECT run_id, lag(run_id) OVER (PARTITION BY model_name ORDER BY trained_at, run_id) AS previous_run_id
    FROM model_runs
    QUALIFY previous_run_id IS NOT NULL
), newest AS (
    SELECT run_id, customerid, score FROM risk_scores
    WHERE score IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY run_id, customerid ORDER BY scored_at DESC, score_id DESC) = 1
), earlier AS (
    SELECT pairs.run_id, customerid, score AS earlier_score FROM pairs JOIN newest ON newest.run_id = previous_run_id
), compared AS (
    SELECT run_id, score, earlier_score FROM newest FULL JOIN earlier USING (run_id, customerid)
)
SELECT run_id, previous_run_id,
       count(score + earlier_score) AS n_both,
       count(score) - n_both AS n_added,
       count(earlier_score) - n_both AS n_dropped,
       count(*) FILTER (score >= 0.4 AND earlier_score < 0.4) AS n_newly_flagged,
       count(*) FILTER (score < 0.4 AND earlier_score >= 0.4) AS n_cleared,
       avg(abs(score - earlier_score)) AS mean_abs_change
FROM pairs LEFT JOIN compared USING (run_id)
GROUP BY run_id, previous_run_id
