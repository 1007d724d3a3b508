WITH valid AS (SELECT DISTINCT * FROM trial_users WHERE treatment IN (0, 1) AND visit IN (0, 1)),
usable AS (SELECT * FROM valid WHERE user_id IN (SELECT user_id FROM valid GROUP BY user_id HAVING count(*) = 1)),
shown AS (SELECT DISTINCT user_id FROM exposure_log),
answered AS (SELECT DISTINCT user_id FROM outcome_log),
compared AS (
    SELECT 'unknown_user' AS "check", user_id, user_id NOT IN (SELECT user_id FROM trial_users) AS hit
    FROM (SELECT * FROM shown UNION SELECT * FROM answered)
    UNION ALL SELECT 'outcome_only', user_id, user_id NOT IN (SELECT user_id FROM shown) FROM answered
    UNION ALL SELECT 'exposed_not_logged', user_id, user_id NOT IN (SELECT user_id FROM shown) FROM usable WHERE exposure = 1
    UNION ALL SELECT 'logged_not_exposed', user_id, coalesce(exposure = 0, false) FROM usable SEMI JOIN shown USING (user_id)
    UNION ALL SELECT 'arm_differs', u.user_id, bool_or(u.treatment IS DISTINCT FROM e.treatment)
    FROM usable u JOIN exposure_log e USING (user_id) GROUP BY ALL
    UNION ALL SELECT 'visit_differs', u.user_id, bool_or(u.visit IS DISTINCT FROM o.visit)
    FROM usable u JOIN outcome_log o USING (user_id) GROUP BY ALL
    UNION ALL SELECT 'conversion_differs', u.user_id, bool_or(u.conversion IS DISTINCT FROM o.conversion)
    FROM usable u JOIN outcome_log o USING (user_id) GROUP BY ALL
)
SELECT c."check", count(user_id) AS n_compared, count(*) FILTER (hit) AS n_users,
    count(*) FILTER (hit) / nullif(count(user_id), 0) AS share
FROM (VALUES ('unknown_user'), ('outcome_only'), ('exposed_not_logged'), ('logged_not_exposed'), ('arm_differs'), ('visit_differs'),
    ('conversion_differs')) c("check")
LEFT JOIN compared USING ("check") GROUP BY ALL
