-- Deliveries, delays and overtaken updates per day of arrival.
WITH updates AS (
    SELECT update_id, customerid, changed_at, received_at, count(*) AS deliveries,
           (epoch_us(received_at) - epoch_us(changed_at)) / 1e6 AS delay
    FROM subscriber_updates
    GROUP BY update_id, customerid, changed_at, received_at
), judged AS (
    SELECT *, customerid IS NOT NULL AND changed_at < max(changed_at) OVER (
               PARTITION BY customerid ORDER BY epoch_us(received_at) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ) AS overtaken
    FROM updates
)
SELECT received_at::DATE AS received_day, sum(deliveries)::BIGINT AS n_deliveries, count(*) AS n_updates,
       count(*) FILTER (delay > 3600) AS n_late, count(*) FILTER (overtaken) AS n_out_of_order,
       quantile_cont(delay, 0.5) AS median_delay, quantile_cont(delay, 0.95) AS p95_delay, max(delay) AS max_delay
FROM judged
GROUP BY received_day
