-- Standardized mean difference of each feature between arms; non-finite values left out per feature.
WITH v AS (SELECT * FROM trial_users WHERE treatment IN (0, 1) AND visit IN (0, 1)),
d AS (SELECT DISTINCT * FROM v),
u AS (SELECT * FROM d WHERE user_id IN (SELECT user_id FROM d GROUP BY user_id HAVING count(*) = 1)),
l AS (SELECT treatment, k.feature, k.x FROM u,
      LATERAL (SELECT unnest(['f0','f1','f2','f3','f4','f5','f6','f7','f8','f9','f10','f11']) AS feature,
                      unnest([f0,f1,f2,f3,f4,f5,f6,f7,f8,f9,f10,f11]) AS x) k),
f AS (SELECT * FROM l WHERE x IS NOT NULL AND NOT isnan(x) AND NOT isinf(x)),
a AS (SELECT feature, avg(x) FILTER (WHERE treatment = 1) AS mt, avg(x) FILTER (WHERE treatment = 0) AS mc,
             var_samp(x) FILTER (WHERE treatment = 1) AS vt, var_samp(x) FILTER (WHERE treatment = 0) AS vc,
             count(x) FILTER (WHERE treatment = 1) AS nt, count(x) FILTER (WHERE treatment = 0) AS nc
      FROM f GROUP BY feature),
s AS (SELECT feature, mt, mc,
             CASE WHEN nt >= 2 AND nc >= 2 THEN
               CASE WHEN sqrt((vt + vc) / 2) = 0 THEN 0.0 ELSE abs(mt - mc) / sqrt((vt + vc) / 2) END END AS smd
      FROM a)
SELECT feature, mt AS mean_treated, mc AS mean_control, smd, smd >= 0.1 AS imbalanced FROM s
