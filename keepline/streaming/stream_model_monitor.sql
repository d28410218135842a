-- Failures, flags and confusion counts per run and seven-day window.
SELECT run_id, scored_at::DATE - days_back::INTEGER AS window_start, count(*) AS n_rows,
       count(*) - count(score) AS n_failed, count(*) FILTER (score >= 0.4) AS n_flagged,
       count(*) FILTER (churn = 1 AND score >= 0.4) AS tp, count(*) FILTER (churn = 0 AND score >= 0.4) AS fp,
       count(*) FILTER (churn = 1 AND score < 0.4) AS fn, count(*) FILTER (churn = 0 AND score < 0.4) AS tn,
       coalesce(tp / nullif(tp + fn, 0), 0) AS recall, coalesce(tp / nullif(tp + fp, 0), 0) AS precision
FROM (SELECT *, unnest(range(7)) AS days_back FROM risk_scores)
GROUP BY run_id, window_start
