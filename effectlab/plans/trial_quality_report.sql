-- Raw rows and distinct users breaking each data rule; every rule reported.
WITH r AS (SELECT *, count(*) OVER (PARTITION BY user_id) AS rows_of_user FROM trial_users),
flags AS (
  SELECT user_id, 'null_feature' AS reason FROM r WHERE list_bool_or(list_transform([f0,f1,f2,f3,f4,f5,f6,f7,f8,f9,f10,f11], lambda x: x IS NULL))
  UNION ALL SELECT user_id, 'nonfinite_feature' FROM r WHERE list_bool_or(list_transform([f0,f1,f2,f3,f4,f5,f6,f7,f8,f9,f10,f11], lambda x: x IS NOT NULL AND (isnan(x) OR isinf(x))))
  UNION ALL SELECT user_id, 'treatment_invalid' FROM r WHERE treatment IS NULL OR treatment NOT IN (0, 1)
  UNION ALL SELECT user_id, 'visit_null' FROM r WHERE visit IS NULL
  UNION ALL SELECT user_id, 'conversion_null' FROM r WHERE conversion IS NULL
  UNION ALL SELECT user_id, 'exposure_null' FROM r WHERE exposure IS NULL
  UNION ALL SELECT user_id, 'assigned_at_null' FROM r WHERE assigned_at IS NULL
  UNION ALL SELECT user_id, 'exposed_control' FROM r WHERE treatment = 0 AND exposure = 1
  UNION ALL SELECT user_id, 'conversion_without_visit' FROM r WHERE conversion = 1 AND visit = 0
  UNION ALL SELECT user_id, 'repeated_user' FROM r WHERE rows_of_user > 1),
names AS (SELECT unnest(['null_feature','nonfinite_feature','treatment_invalid','visit_null','conversion_null',
                         'exposure_null','assigned_at_null','exposed_control','conversion_without_visit','repeated_user']) AS reason),
c AS (SELECT reason, count(*) AS n_rows, count(DISTINCT user_id) AS n_users FROM flags GROUP BY reason)
SELECT reason, CAST(coalesce(n_rows, 0) AS BIGINT) AS n_rows, CAST(coalesce(n_users, 0) AS BIGINT) AS n_users
FROM names LEFT JOIN c USING (reason)
