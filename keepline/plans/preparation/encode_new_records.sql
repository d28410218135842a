-- Production feature vectors of the raw records, learned from the cleaned customers.
WITH learned AS (
    SELECT list_sort(list_distinct(list(seniorcitizen))) AS seniorcitizen,
           list_sort(list_distinct(list(internetservice))) AS internetservice,
           list_sort(list_distinct(list(onlinesecurity))) AS onlinesecurity,
           list_sort(list_distinct(list(techsupport))) AS techsupport,
           list_sort(list_distinct(list(contract))) AS contract,
           list_sort(list_distinct(list(paperlessbilling))) AS paperlessbilling,
           list_sort(list_distinct(list(paymentmethod))) AS paymentmethod,
           avg(tenure) AS tenure_mean,
           coalesce(nullif(stddev_pop(tenure), 0), 1) AS tenure_spread,
           avg(monthlycharges) AS charges_mean,
           coalesce(nullif(stddev_pop(monthlycharges), 0), 1) AS charges_spread
    FROM subscriber_silver
    WHERE tenure IS NOT NULL AND isfinite(monthlycharges)
), records AS (
    SELECT * REPLACE (if(seniorcitizen = 1, 'Yes', 'No') AS seniorcitizen), (SELECT learned FROM learned) AS known
    FROM subscriber_bronze
    WHERE tenure IS NOT NULL AND isfinite(monthlycharges)
)
SELECT customerid, flatten([
    [(v IS NOT DISTINCT FROM seniorcitizen)::DOUBLE FOR v IN known.seniorcitizen],
    [(v IS NOT DISTINCT FROM internetservice)::DOUBLE FOR v IN known.internetservice],
    [(v IS NOT DISTINCT FROM onlinesecurity)::DOUBLE FOR v IN known.onlinesecurity],
    [(v IS NOT DISTINCT FROM techsupport)::DOUBLE FOR v IN known.techsupport],
    [(v IS NOT DISTINCT FROM contract)::DOUBLE FOR v IN known.contract],
    [(v IS NOT DISTINCT FROM paperlessbilling)::DOUBLE FOR v IN known.paperlessbilling],
    [(v IS NOT DISTINCT FROM paymentmethod)::DOUBLE FOR v IN known.paymentmethod],
    [(tenure - known.tenure_mean) / known.tenure_spread, (monthlycharges - known.charges_mean) / known.charges_spread]
]) AS features
FROM records
