-- Visit effect per partner with a normal 95% interval.
WITH v AS (SELECT * FROM trial_users WHERE treatment IN (0, 1) AND visit IN (0, 1)),
d AS (SELECT DISTINCT * FROM v),
u AS (SELECT * FROM d WHERE user_id IN (SELECT user_id FROM d GROUP BY user_id HAVING count(*) = 1)),
a AS (SELECT partner_id,
        count(*) FILTER (WHERE treatment = 1) AS nt, count(*) FILTER (WHERE treatment = 0) AS nc,
        avg(CAST(visit AS DOUBLE)) FILTER (WHERE treatment = 1) AS mt, avg(CAST(visit AS DOUBLE)) FILTER (WHERE treatment = 0) AS mc,
        var_samp(CAST(visit AS DOUBLE)) FILTER (WHERE treatment = 1) AS vt, var_samp(CAST(visit AS DOUBLE)) FILTER (WHERE treatment = 0) AS vc
      FROM u GROUP BY partner_id)
SELECT partner_id, CAST(nt AS BIGINT) AS n_treated, CAST(nc AS BIGINT) AS n_control, mt AS treated_mean, mc AS control_mean,
       mt - mc AS ate, sqrt(vt / nt + vc / nc) AS se,
       mt - mc - 1.959963984540054 * sqrt(vt / nt + vc / nc) AS ci_low,
       mt - mc + 1.959963984540054 * sqrt(vt / nt + vc / nc) AS ci_high
FROM a
