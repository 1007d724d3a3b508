-- Normalized Qini area per partner and strategy on the test split, the partner's ranking and the overall best.
WITH v AS (SELECT * FROM trial_users WHERE treatment IN (0, 1) AND visit IN (0, 1)),
d AS (SELECT DISTINCT * FROM v),
u AS (SELECT user_id, partner_id FROM d WHERE user_id IN (SELECT user_id FROM d GROUP BY user_id HAVING count(*) = 1)),
s AS (SELECT 'p' AS scope, u.partner_id, t.* FROM score_sheet t JOIN u USING (user_id) WHERE t.split = 'test'
      UNION ALL SELECT 'o', NULL, t.* FROM score_sheet t WHERE t.split = 'test'),
l AS (SELECT scope, partner_id, 'random' AS strategy, treatment, outcome, random AS score FROM s
  UNION ALL SELECT scope, partner_id, 'response_model', treatment, outcome, response_model FROM s
  UNION ALL SELECT scope, partner_id, 's_learner', treatment, outcome, s_learner FROM s
  UNION ALL SELECT scope, partner_id, 't_learner', treatment, outcome, t_learner FROM s
  UNION ALL SELECT scope, partner_id, 'x_learner', treatment, outcome, x_learner FROM s
  UNION ALL SELECT scope, partner_id, 'class_transformation', treatment, outcome, class_transformation FROM s
  UNION ALL SELECT scope, partner_id, 'causal_forest', treatment, outcome, causal_forest FROM s),
f0 AS (SELECT * FROM l WHERE score IS NOT NULL AND NOT isnan(score)),
grp AS (SELECT scope, partner_id, strategy, count(*) AS n,
               count(*) FILTER (WHERE treatment = 1) > 0 AND count(*) FILTER (WHERE treatment = 0) > 0
               AND min(outcome) < max(outcome) AS ok
        FROM f0 GROUP BY ALL),
f AS (SELECT f0.* FROM f0 JOIN grp ON f0.scope = grp.scope AND f0.partner_id IS NOT DISTINCT FROM grp.partner_id
      AND f0.strategy = grp.strategy WHERE grp.ok),
p AS (SELECT scope, partner_id, strategy, treatment, outcome,
             CAST(outcome * treatment - outcome * (1 - treatment) AS DOUBLE) AS score FROM f),
g0 AS (SELECT 'm' AS kind, * FROM f UNION ALL SELECT 'p', * FROM p),
g AS (SELECT kind, scope, partner_id, strategy, score, count(*) AS n, count(*) FILTER (WHERE treatment = 1) AS nt,
             count(*) FILTER (WHERE treatment = 0) AS nc, coalesce(sum(outcome) FILTER (WHERE treatment = 1), 0) AS yt,
             coalesce(sum(outcome) FILTER (WHERE treatment = 0), 0) AS yc FROM g0 GROUP BY ALL),
c AS (SELECT *, sum(n) OVER w AS cn, CAST(sum(nt) OVER w AS DOUBLE) AS cnt, CAST(sum(nc) OVER w AS DOUBLE) AS cnc,
             CAST(sum(yt) OVER w AS DOUBLE) AS cyt, CAST(sum(yc) OVER w AS DOUBLE) AS cyc
      FROM g WINDOW w AS (PARTITION BY kind, scope, partner_id, strategy ORDER BY score DESC
                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
auc AS (SELECT kind, scope, partner_id, strategy,
               sum(n * ((CASE WHEN cnc > 0 THEN cyt - cyc * cnt / cnc ELSE 0.0 END)
                       + (CASE WHEN cnc - nc > 0 THEN (cyt - yt) - (cyc - yc) * (cnt - nt) / (cnc - nc) ELSE 0.0 END)) / 2) AS a
        FROM c GROUP BY ALL),
tot AS (SELECT scope, partner_id, strategy, count(*) AS n, CAST(count(*) FILTER (WHERE treatment = 1) AS DOUBLE) AS nt,
               CAST(count(*) FILTER (WHERE treatment = 0) AS DOUBLE) AS nc,
               CAST(coalesce(sum(outcome) FILTER (WHERE treatment = 1), 0) AS DOUBLE) AS yt,
               CAST(coalesce(sum(outcome) FILTER (WHERE treatment = 0), 0) AS DOUBLE) AS yc FROM f GROUP BY ALL),
q AS (SELECT t.scope, t.partner_id, t.strategy,
             CASE WHEN pa.a - t.n * (CASE WHEN t.nc > 0 THEN t.yt - t.yc * t.nt / t.nc ELSE 0.0 END) / 2 <> 0
                  THEN (ma.a - t.n * (CASE WHEN t.nc > 0 THEN t.yt - t.yc * t.nt / t.nc ELSE 0.0 END) / 2)
                     / (pa.a - t.n * (CASE WHEN t.nc > 0 THEN t.yt - t.yc * t.nt / t.nc ELSE 0.0 END) / 2) END AS qini_auc
      FROM tot t
      JOIN auc ma ON ma.kind = 'm' AND ma.scope = t.scope AND ma.partner_id IS NOT DISTINCT FROM t.partner_id AND ma.strategy = t.strategy
      JOIN auc pa ON pa.kind = 'p' AND pa.scope = t.scope AND pa.partner_id IS NOT DISTINCT FROM t.partner_id AND pa.strategy = t.strategy),
top AS (SELECT strategy AS overall_best FROM q WHERE scope = 'o' ORDER BY qini_auc DESC NULLS LAST, strategy LIMIT 1),
per AS (SELECT grp.partner_id, grp.strategy, CAST(grp.n AS BIGINT) AS n_rows, q.qini_auc
        FROM grp LEFT JOIN q ON q.scope = 'p' AND q.partner_id IS NOT DISTINCT FROM grp.partner_id AND q.strategy = grp.strategy
        WHERE grp.scope = 'p'),
r AS (SELECT *, CASE WHEN qini_auc IS NOT NULL THEN CAST(row_number() OVER (PARTITION BY partner_id
             ORDER BY qini_auc DESC NULLS LAST, strategy) AS INTEGER) END AS rank FROM per)
SELECT partner_id, strategy, n_rows, qini_auc, rank, rank = 1 AS best, overall_best,
       CASE WHEN rank = 1 THEN strategy = overall_best END AS agrees
FROM r, top
