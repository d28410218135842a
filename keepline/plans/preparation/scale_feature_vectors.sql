-- The experiment's feature vectors, each slot divided by its sample deviation.
WITH usable AS (
    SELECT * FROM subscriber_silver WHERE isfinite(monthlycharges) AND isfinite(totalcharges)
), cells AS (
    SELECT customerid, generate_subscripts(categories, 1) AS block, unnest(categories) AS value
    FROM (SELECT customerid, [
        gender, seniorcitizen, partner, dependents, phoneservice, multiplelines, internetservice,
        onlinesecurity, onlinebackup, techsupport, contract, paperlessbilling] AS categories FROM usable)
), vocabulary AS (
    SELECT block, value, row_number() OVER (PARTITION BY block ORDER BY count(*) DESC, value) AS slot
    FROM cells WHERE value IS NOT NULL
    GROUP BY block, value
), slots AS (
    SELECT customerid, block, slot, (cells.value IS NOT DISTINCT FROM vocabulary.value)::DOUBLE AS x
    FROM cells JOIN vocabulary USING (block)
    UNION ALL SELECT customerid, 13, 1, monthlycharges FROM usable
    UNION ALL SELECT customerid, 14, 1, totalcharges FROM usable
), spreads AS (
    SELECT block, slot, nullif(stddev_samp(x), 0) AS spread FROM slots GROUP BY block, slot
)
SELECT customerid, churn, list(coalesce(x / spread, 0) ORDER BY block, slot) AS features
FROM slots JOIN spreads USING (block, slot) JOIN usable USING (customerid)
GROUP BY customerid, churn
