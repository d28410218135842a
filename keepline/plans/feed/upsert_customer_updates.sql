-- The raw records after all updates.
WITH winners AS (
    SELECT * FROM subscriber_updates
    WHERE customerid IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customerid ORDER BY changed_at DESC, update_id DESC) = 1
)
SELECT * EXCLUDE (update_id, changed_at, received_at, is_delete), update_id FROM winners WHERE NOT is_delete
UNION ALL
SELECT *, NULL FROM subscriber_bronze ANTI JOIN winners USING (customerid)
