-- Verdict and headline per outcome from the normal-approximation effect.
WITH v AS (SELECT * FROM trial_users WHERE treatment IN (0, 1) AND visit IN (0, 1)),
d AS (SELECT DISTINCT * FROM v),
u AS (SELECT * FROM d WHERE user_id IN (SELECT user_id FROM d GROUP BY user_id HAVING count(*) = 1)),
l AS (SELECT 'visit' AS outcome, 1 AS o, treatment, CAST(visit AS DOUBLE) AS y FROM u
      UNION ALL SELECT 'conversion', 2, treatment, CAST(conversion AS DOUBLE) FROM u WHERE conversion IS NOT NULL),
a AS (SELECT outcome, o, count(*) FILTER (WHERE treatment = 1) AS nt, count(*) FILTER (WHERE treatment = 0) AS nc,
        avg(y) FILTER (WHERE treatment = 1) AS mt, avg(y) FILTER (WHERE treatment = 0) AS mc,
        var_samp(y) FILTER (WHERE treatment = 1) AS vt, var_samp(y) FILTER (WHERE treatment = 0) AS vc
      FROM l GROUP BY outcome, o),
e AS (SELECT *, mt - mc AS ate, CASE WHEN mc <> 0 THEN (mt - mc) / mc END AS rl,
             mt - mc - 1.959963984540054 * sqrt(vt / nt + vc / nc) AS lo,
             mt - mc + 1.959963984540054 * sqrt(vt / nt + vc / nc) AS hi FROM a)
SELECT outcome, coalesce(lo > 0 OR hi < 0, false) AS worked,
       CASE WHEN coalesce(lo > 0 OR hi < 0, false) THEN 'The campaign worked' ELSE 'Inconclusive - the CI includes 0' END
       || ': ' || outcome || ' rate ' || coalesce(printf('%+.2f', ate * 100), 'nan') || 'pp (95% CI '
       || coalesce(printf('%.2f', lo * 100), 'nan') || ' to ' || coalesce(printf('%.2f', hi * 100), 'nan')
       || 'pp), relative lift ' || coalesce(printf('%.1f', rl * 100), 'nan') || '%' AS headline,
       CAST(nt AS BIGINT) AS n_treated, CAST(nc AS BIGINT) AS n_control
FROM e ORDER BY o
