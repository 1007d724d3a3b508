-- Wald estimator: intention-to-treat effect over the exposure difference between arms.
WITH v AS (SELECT * FROM trial_users WHERE treatment IN (0, 1) AND visit IN (0, 1)),
d AS (SELECT DISTINCT * FROM v),
u AS (SELECT * FROM d WHERE user_id IN (SELECT user_id FROM d GROUP BY user_id HAVING count(*) = 1)),
l AS (SELECT 'visit' AS outcome, 1 AS o, treatment, CAST(visit AS DOUBLE) AS y, CAST(exposure AS DOUBLE) AS e FROM u WHERE exposure IS NOT NULL
      UNION ALL SELECT 'conversion', 2, treatment, CAST(conversion AS DOUBLE), CAST(exposure AS DOUBLE) FROM u
      WHERE exposure IS NOT NULL AND conversion IS NOT NULL),
a AS (SELECT outcome, o, avg(y) FILTER (WHERE treatment = 1) - avg(y) FILTER (WHERE treatment = 0) AS iy,
             avg(e) FILTER (WHERE treatment = 1) - avg(e) FILTER (WHERE treatment = 0) AS ie FROM l GROUP BY outcome, o)
SELECT outcome, iy AS itt_outcome, ie AS itt_exposure, iy / ie AS cace FROM a ORDER BY o
