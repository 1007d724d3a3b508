-- Outcome and exposure rates per arm over usable rows.
WITH v AS (SELECT * FROM trial_users WHERE treatment IN (0, 1) AND visit IN (0, 1)),
d AS (SELECT DISTINCT * FROM v),
u AS (SELECT * FROM d WHERE user_id IN (SELECT user_id FROM d GROUP BY user_id HAVING count(*) = 1))
SELECT treatment, CAST(count(*) AS BIGINT) AS n_rows, avg(CAST(visit AS DOUBLE)) AS visit_rate,
       avg(CAST(conversion AS DOUBLE)) AS conversion_rate, avg(CAST(exposure AS DOUBLE)) AS exposure_rate
FROM u GROUP BY treatment
