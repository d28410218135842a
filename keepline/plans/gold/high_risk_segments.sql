-- The ten segments of at least 1% of the scored records with the highest share flagged.
WITH newest AS (
    SELECT customerid, score FROM risk_scores
    WHERE score IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customerid ORDER BY scored_at DESC, score_id DESC) = 1
), segments AS (
    SELECT contract, internetservice, paymentmethod, count(*) AS n_scored, count(*) FILTER (score >= 0.4) AS n_flagged,
           n_flagged / n_scored AS flagged_share, avg(score) AS mean_score,
           coalesce(sum(score * monthlycharges) FILTER (isfinite(monthlycharges)), 0) AS revenue_at_risk
    FROM subscriber_bronze JOIN newest USING (customerid)
    GROUP BY contract, internetservice, paymentmethod
    QUALIFY 100 * count(*) >= sum(count(*)) OVER ()
)
SELECT (row_number() OVER (
           ORDER BY flagged_share DESC, n_scored DESC,
                    contract NULLS LAST, internetservice NULLS LAST, paymentmethod NULLS LAST
       ))::INTEGER AS risk_rank, *
FROM segments
QUALIFY risk_rank <= 10
