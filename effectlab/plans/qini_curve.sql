-- Qini curve per strategy on the test split: one point per distinct score plus the origin.
WITH l AS (
  SELECT 'random' AS strategy, treatment, outcome, random AS score FROM score_sheet WHERE split = 'test'
  UNION ALL SELECT 'response_model', treatment, outcome, response_model FROM score_sheet WHERE split = 'test'
  UNION ALL SELECT 's_learner', treatment, outcome, s_learner FROM score_sheet WHERE split = 'test'
  UNION ALL SELECT 't_learner', treatment, outcome, t_learner FROM score_sheet WHERE split = 'test'
  UNION ALL SELECT 'x_learner', treatment, outcome, x_learner FROM score_sheet WHERE split = 'test'
  UNION ALL SELECT 'class_transformation', treatment, outcome, class_transformation FROM score_sheet WHERE split = 'test'
  UNION ALL SELECT 'causal_forest', treatment, outcome, causal_forest FROM score_sheet WHERE split = 'test'),
f AS (SELECT * FROM l WHERE score IS NOT NULL AND NOT isnan(score)),
g AS (SELECT strategy, score, count(*) AS n, count(*) FILTER (WHERE treatment = 1) AS nt,
             count(*) FILTER (WHERE treatment = 0) AS nc, coalesce(sum(outcome) FILTER (WHERE treatment = 1), 0) AS yt,
             coalesce(sum(outcome) FILTER (WHERE treatment = 0), 0) AS yc FROM f GROUP BY strategy, score),
c AS (SELECT strategy, row_number() OVER w AS point_index, sum(n) OVER w AS cn, CAST(sum(nt) OVER w AS DOUBLE) AS cnt,
             CAST(sum(nc) OVER w AS DOUBLE) AS cnc, CAST(sum(yt) OVER w AS DOUBLE) AS cyt, CAST(sum(yc) OVER w AS DOUBLE) AS cyc
      FROM g WINDOW w AS (PARTITION BY strategy ORDER BY score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
pts AS (SELECT strategy, 0 AS point_index, 0 AS n, 0.0 AS qini FROM (SELECT DISTINCT strategy FROM f)
        UNION ALL SELECT strategy, point_index, cn, CASE WHEN cnc > 0 THEN cyt - cyc * cnt / cnc ELSE 0.0 END FROM c)
SELECT strategy, CAST(point_index AS BIGINT) AS point_index, CAST(n AS BIGINT) AS n, qini FROM pts
