-- Each exposure with its validity and the first rule it breaks.
WITH r AS (SELECT user_id, event_time,
  CASE WHEN user_id IS NULL THEN 'missing_user'
       WHEN event_time IS NULL THEN 'null_event_time'
       WHEN treatment IS NULL OR treatment NOT IN (0, 1) THEN 'bad_treatment'
       WHEN list_bool_or(list_transform([f0,f1,f2,f3,f4,f5,f6,f7,f8,f9,f10,f11], lambda x: x IS NULL)) THEN 'null_feature'
       WHEN list_bool_or(list_transform([f0,f1,f2,f3,f4,f5,f6,f7,f8,f9,f10,f11], lambda x: isnan(x) OR isinf(x))) THEN 'nonfinite_feature'
  END AS reason FROM exposure_log)
SELECT user_id, event_time, reason IS NULL AS valid, reason FROM r
