-- Down-sampled Qini curves resampled on the union of their n values by linear interpolation.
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
        UNION ALL SELECT strategy, point_index, cn, CASE WHEN cnc > 0 THEN cyt - cyc * cnt / cnc ELSE 0.0 END FROM c),
m AS (SELECT strategy, count(*) AS m FROM pts GROUP BY strategy),
keep AS (SELECT strategy, unnest(list_distinct(list_transform(range(200), lambda i: CAST(floor(i * (m - 1) / 199) AS BIGINT)))) AS point_index
         FROM m WHERE m > 200
         UNION ALL SELECT p.strategy, p.point_index FROM pts p JOIN m USING (strategy) WHERE m <= 200),
d AS (SELECT p.strategy, p.n, p.qini FROM pts p JOIN keep k ON p.strategy = k.strategy AND p.point_index = k.point_index),
grid AS (SELECT DISTINCT n AS x FROM d),
cells AS (SELECT s.strategy, g.x FROM (SELECT DISTINCT strategy FROM d) s, grid g),
lo AS (SELECT c.strategy, c.x, arg_max(d.qini, d.n) AS q0, max(d.n) AS n0 FROM cells c JOIN d ON c.strategy = d.strategy AND d.n <= c.x GROUP BY 1, 2),
hi AS (SELECT c.strategy, c.x, arg_min(d.qini, d.n) AS q1, min(d.n) AS n1 FROM cells c JOIN d ON c.strategy = d.strategy AND d.n >= c.x GROUP BY 1, 2)
SELECT c.strategy, CAST(c.x AS BIGINT) AS n,
       CASE WHEN lo.n0 IS NULL THEN hi.q1 WHEN hi.n1 IS NULL THEN lo.q0 WHEN hi.n1 = lo.n0 THEN lo.q0
            ELSE lo.q0 + (hi.q1 - lo.q0) * (c.x - lo.n0) / (hi.n1 - lo.n0) END AS qini
FROM cells c LEFT JOIN lo USING (strategy, x) LEFT JOIN hi USING (strategy, x)
