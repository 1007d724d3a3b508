-- Effect over all same-user exposure x outcome pairs, no time bound.
WITH p AS (SELECT e.treatment, o.visit FROM exposure_log e JOIN outcome_log o ON e.user_id = o.user_id),
a AS (SELECT count(*) AS n, avg(CAST(visit AS DOUBLE)) FILTER (WHERE treatment = 1) AS tr,
             avg(CAST(visit AS DOUBLE)) FILTER (WHERE treatment = 0) AS cr FROM p)
SELECT CAST(n AS BIGINT) AS n_events, tr AS treated_rate, cr AS control_rate, tr - cr AS batch_ate FROM a
