-- Closed-form power analysis per outcome (Cohen's h).
WITH v AS (SELECT * FROM trial_users WHERE treatment IN (0, 1) AND visit IN (0, 1)),
d AS (SELECT DISTINCT * FROM v),
u AS (SELECT * FROM d WHERE user_id IN (SELECT user_id FROM d GROUP BY user_id HAVING count(*) = 1)),
l AS (SELECT 'visit' AS outcome, 1 AS o, treatment, CAST(visit AS DOUBLE) AS y FROM u
      UNION ALL SELECT 'conversion', 2, treatment, CAST(conversion AS DOUBLE) FROM u WHERE conversion IS NOT NULL),
a AS (SELECT outcome, o, count(*) FILTER (WHERE treatment = 1) AS nt, count(*) FILTER (WHERE treatment = 0) AS nc,
        avg(y) FILTER (WHERE treatment = 1) AS pt, avg(y) FILTER (WHERE treatment = 0) AS pc
      FROM l GROUP BY outcome, o),
h AS (SELECT *, (1.959963984540054 + 0.8416212335729143) * sqrt(1.0 / nc + 1.0 / nt) AS mh,
             2 * asin(sqrt(pt)) - 2 * asin(sqrt(pc)) AS oh FROM a)
SELECT outcome, CAST(nt AS BIGINT) AS n_treated, CAST(nc AS BIGINT) AS n_control, mh AS mde_cohens_h,
       pow(sin((2 * asin(sqrt(pc)) + mh) / 2), 2) - pc AS mde_abs, oh AS observed_cohens_h,
       CASE WHEN oh <> 0 THEN 2 * pow((1.959963984540054 + 0.8416212335729143) / oh, 2) END AS n_required_per_group
FROM h ORDER BY o
