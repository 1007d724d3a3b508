-- Tunable strategies ranked by validation Qini AUC; top two are candidates, the first is best.
WITH l AS (
  SELECT 's_learner' AS strategy, treatment, outcome, s_learner AS score FROM score_sheet WHERE split = 'val'
  UNION ALL SELECT 't_learner', treatment, outcome, t_learner FROM score_sheet WHERE split = 'val'
  UNION ALL SELECT 'x_learner', treatment, outcome, x_learner FROM score_sheet WHERE split = 'val'
  UNION ALL SELECT 'class_transformation', treatment, outcome, class_transformation FROM score_sheet WHERE split = 'val'
  UNION ALL SELECT 'causal_forest', treatment, outcome, causal_forest FROM score_sheet WHERE split = 'val'),
f AS (SELECT * FROM l WHERE score IS NOT NULL AND NOT isnan(score)),
p AS (SELECT strategy, treatment, outcome, CAST(outcome * treatment - outcome * (1 - treatment) AS DOUBLE) AS score FROM f),
g0 AS (SELECT 'm' AS kind, strategy, score, treatment, outcome FROM f UNION ALL SELECT 'p', strategy, score, treatment, outcome FROM p),
g AS (SELECT kind || strategy AS strategy, score, count(*) AS n, count(*) FILTER (WHERE treatment = 1) AS nt,
             count(*) FILTER (WHERE treatment = 0) AS nc, coalesce(sum(outcome) FILTER (WHERE treatment = 1), 0) AS yt,
             coalesce(sum(outcome) FILTER (WHERE treatment = 0), 0) AS yc FROM g0 GROUP BY 1, 2),
c2 AS (SELECT strategy, score, sum(n) OVER w AS cn, CAST(sum(nt) OVER w AS DOUBLE) AS cnt,
             CAST(sum(nc) OVER w AS DOUBLE) AS cnc, CAST(sum(yt) OVER w AS DOUBLE) AS cyt, CAST(sum(yc) OVER w AS DOUBLE) AS cyc
      FROM g WINDOW w AS (PARTITION BY strategy ORDER BY score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
auc AS (SELECT strategy, sum((cn - (cn - n)) * (q + pq) / 2) AS a FROM (
        SELECT c.strategy, c.cn, g.n,
               CASE WHEN cnc > 0 THEN cyt - cyc * cnt / cnc ELSE 0.0 END AS q,
               CASE WHEN cnc - g.nc > 0 THEN (cyt - g.yt) - (cyc - g.yc) * (cnt - g.nt) / (cnc - g.nc) ELSE 0.0 END AS pq
        FROM c2 c JOIN g ON c.strategy = g.strategy AND c.score = g.score) GROUP BY strategy),
tot AS (SELECT strategy, count(*) AS n, CAST(count(*) FILTER (WHERE treatment = 1) AS DOUBLE) AS nt,
               CAST(count(*) FILTER (WHERE treatment = 0) AS DOUBLE) AS nc,
               CAST(coalesce(sum(outcome) FILTER (WHERE treatment = 1), 0) AS DOUBLE) AS yt,
               CAST(coalesce(sum(outcome) FILTER (WHERE treatment = 0), 0) AS DOUBLE) AS yc FROM f GROUP BY strategy),
r AS (SELECT strategy, n, n * (CASE WHEN nc > 0 THEN yt - yc * nt / nc ELSE 0.0 END) / 2 AS ar FROM tot),
q AS (SELECT r.strategy, CAST(r.n AS BIGINT) AS n_rows,
       CASE WHEN pa.a - r.ar <> 0 THEN (ma.a - r.ar) / (pa.a - r.ar) END AS qini_auc
FROM r JOIN auc ma ON ma.strategy = 'm' || r.strategy JOIN auc pa ON pa.strategy = 'p' || r.strategy)
SELECT strategy, qini_auc, CAST(row_number() OVER (ORDER BY qini_auc DESC NULLS LAST, strategy) AS INTEGER) AS rank,
       row_number() OVER (ORDER BY qini_auc DESC NULLS LAST, strategy) <= 2 AS candidate,
       row_number() OVER (ORDER BY qini_auc DESC NULLS LAST, strategy) = 1 AS best
FROM q
