-- Width and place of each feature set's columns in its vector.
WITH sets(feature_set, names) AS (
    VALUES ('production', [
        'seniorcitizen', 'internetservice', 'onlinesecurity', 'techsupport', 'contract', 'paperlessbilling',
        'paymentmethod', 'tenure', 'monthlycharges']),
    ('experiment', [
        'gender', 'seniorcitizen', 'partner', 'dependents', 'phoneservice', 'multiplelines', 'internetservice',
        'onlinesecurity', 'onlinebackup', 'techsupport', 'contract', 'paperlessbilling', 'monthlycharges',
        'totalcharges'])
), chosen AS (
    SELECT feature_set, unnest(names) AS column_name, generate_subscripts(names, 1) AS place FROM sets
), widths AS (
    SELECT column_name, count(DISTINCT value) AS n_values
    FROM (SELECT * EXCLUDE (customerid, tenure, monthlycharges, totalcharges, churn) FROM subscriber_silver)
    UNPIVOT (value FOR column_name IN (COLUMNS(*)))
    GROUP BY column_name
), typed AS (
    SELECT feature_set, column_name, place,
           CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' ELSE 'double' END AS data_type,
           if(data_type = 'string', coalesce(n_values, 0), 1) AS n_slots
    FROM chosen JOIN (DESCRIBE subscriber_silver) USING (column_name) LEFT JOIN widths USING (column_name)
)
SELECT feature_set, column_name, data_type, column_name || if(data_type = 'string', '_ohe', '') AS feature_name, n_slots,
       (sum(n_slots) OVER (PARTITION BY feature_set ORDER BY place) - n_slots)::BIGINT AS first_slot
FROM typed
