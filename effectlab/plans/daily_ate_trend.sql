-- Daily and cumulative visit effect by UTC assignment date.
WITH v AS (SELECT * FROM trial_users WHERE treatment IN (0, 1) AND visit IN (0, 1)),
d AS (SELECT DISTINCT * FROM v),
u AS (SELECT * FROM d WHERE user_id IN (SELECT user_id FROM d GROUP BY user_id HAVING count(*) = 1)),
a AS (SELECT CAST(timezone('UTC', assigned_at) AS DATE) AS assignment_date,
        count(*) FILTER (WHERE treatment = 1) AS dt, count(*) FILTER (WHERE treatment = 0) AS dc,
        sum(visit) FILTER (WHERE treatment = 1) AS yt, sum(visit) FILTER (WHERE treatment = 0) AS yc
      FROM u WHERE assigned_at IS NOT NULL GROUP BY 1),
c AS (SELECT *, sum(dt) OVER w AS ct, sum(dc) OVER w AS cc, sum(yt) OVER w AS cyt, sum(yc) OVER w AS cyc
      FROM a WINDOW w AS (ORDER BY assignment_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT assignment_date, CAST(dt AS BIGINT) AS day_treated, CAST(dc AS BIGINT) AS day_control,
       CASE WHEN dt > 0 AND dc > 0 THEN CAST(yt AS DOUBLE) / dt - CAST(yc AS DOUBLE) / dc END AS day_ate,
       CAST(ct AS BIGINT) AS cum_treated, CAST(cc AS BIGINT) AS cum_control,
       CASE WHEN ct > 0 AND cc > 0 THEN CAST(cyt AS DOUBLE) / ct - CAST(cyc AS DOUBLE) / cc END AS cum_ate
FROM c
