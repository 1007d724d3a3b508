-- Effect per outcome with relative lift and normal 95% interval over usable rows.
WITH v AS (SELECT * FROM trial_users WHERE treatment IN (0, 1) AND visit IN (0, 1)),
d AS (SELECT DISTINCT * FROM v),
u AS (SELECT * FROM d WHERE user_id IN (SELECT user_id FROM d GROUP BY user_id HAVING count(*) = 1)),
l AS (SELECT 'visit' AS outcome, 1 AS o, treatment, CAST(visit AS DOUBLE) AS y FROM u
      UNION ALL SELECT 'conversion', 2, treatment, CAST(conversion AS DOUBLE) FROM u WHERE conversion IS NOT NULL),
a AS (SELECT outcome, o,
        count(*) FILTER (WHERE treatment = 1) AS nt, count(*) FILTER (WHERE treatment = 0) AS nc,
        avg(y) FILTER (WHERE treatment = 1) AS mt, avg(y) FILTER (WHERE treatment = 0) AS mc,
        var_samp(y) FILTER (WHERE treatment = 1) AS vt, var_samp(y) FILTER (WHERE treatment = 0) AS vc
      FROM l GROUP BY outcome, o)
SELECT outcome, CAST(nt AS BIGINT) AS n_treated, CAST(nc AS BIGINT) AS n_control, mt AS treated_mean, mc AS control_mean,
       mt - mc AS ate, CASE WHEN mc <> 0 THEN (mt - mc) / mc END AS relative_lift,
       sqrt(vt / nt + vc / nc) AS se,
       mt - mc - 1.959963984540054 * sqrt(vt / nt + vc / nc) AS ci_low,
       mt - mc + 1.959963984540054 * sqrt(vt / nt + vc / nc) AS ci_high
FROM a ORDER BY o
