-- Distinct raw records and how often each occurs.
SELECT *, count(*) AS n_copies FROM subscriber_bronze GROUP BY ALL
