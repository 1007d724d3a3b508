-- Exposures per logged arm with no outcome of the same user within one hour after them.
WITH e AS (SELECT row_number() OVER () AS rid, * FROM exposure_log),
m AS (SELECT DISTINCT e.rid FROM e JOIN outcome_log o ON e.user_id = o.user_id
      AND o.event_time >= e.event_time AND o.event_time <= e.event_time + 3600.0)
SELECT treatment, CAST(count(*) AS BIGINT) AS n_exposures, CAST(count(*) FILTER (WHERE m.rid IS NULL) AS BIGINT) AS n_unmatched,
       count(*) FILTER (WHERE m.rid IS NULL) / count(*) AS unmatched_share
FROM e LEFT JOIN m USING (rid) GROUP BY treatment
