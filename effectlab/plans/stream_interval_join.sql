-- Every exposure-outcome pair of a user with the outcome within one hour after the exposure.
WITH p AS (SELECT e.user_id, e.event_time AS exposure_time, o.event_time AS outcome_time, e.treatment, o.visit, o.conversion
      FROM exposure_log e JOIN outcome_log o ON e.user_id = o.user_id
       AND o.event_time >= e.event_time AND o.event_time <= e.event_time + 3600.0
      WHERE e.event_time IS NOT NULL AND o.event_time IS NOT NULL)
SELECT * FROM p
