-- Each score with the winning update among those received by then.
SELECT score_id, s.customerid, score, update_id, is_delete, contract, tenure, monthlycharges
FROM risk_scores s LEFT JOIN subscriber_updates u ON u.customerid = s.customerid AND received_at <= scored_at
QUALIFY row_number() OVER (PARTITION BY score_id ORDER BY changed_at DESC, update_id DESC) = 1
