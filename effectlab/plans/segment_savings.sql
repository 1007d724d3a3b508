-- Savings from not targeting sure things and sleeping dogs, with a total row per strategy.
WITH l AS (
  SELECT 's_learner' AS strategy, treatment, outcome, s_learner AS score, response_model AS response FROM score_sheet WHERE split = 'test'
  UNION ALL SELECT 't_learner', treatment, outcome, t_learner, response_model FROM score_sheet WHERE split = 'test'
  UNION ALL SELECT 'x_learner', treatment, outcome, x_learner, response_model FROM score_sheet WHERE split = 'test'
  UNION ALL SELECT 'class_transformation', treatment, outcome, class_transformation, response_model FROM score_sheet WHERE split = 'test'
  UNION ALL SELECT 'causal_forest', treatment, outcome, causal_forest, response_model FROM score_sheet WHERE split = 'test'),
f AS (SELECT * FROM l WHERE score IS NOT NULL AND NOT isnan(score) AND response IS NOT NULL),
s AS (SELECT strategy, quantile_cont(score, 0.5) AS m, 0.5 * stddev_pop(score) AS eps, quantile_cont(response, 0.5) AS rm,
             count(*) AS total FROM f GROUP BY strategy),
t AS (SELECT f.*, CASE WHEN score > m + eps THEN 'persuadables' WHEN score < m - eps THEN 'sleeping_dogs'
                       WHEN response >= rm THEN 'sure_things' ELSE 'lost_causes' END AS segment, total
      FROM f JOIN s USING (strategy)),
a AS (SELECT strategy, segment, count(*) AS n,
             avg(CAST(outcome AS DOUBLE)) FILTER (WHERE treatment = 1) - avg(CAST(outcome AS DOUBLE)) FILTER (WHERE treatment = 0) AS ou
      FROM t GROUP BY 1, 2),
grid AS (SELECT strategy, total, unnest(['persuadables', 'sure_things', 'lost_causes', 'sleeping_dogs']) AS segment FROM s),
seg AS (SELECT g.strategy, g.segment, CAST(coalesce(a.n, 0) AS BIGINT) AS n, coalesce(a.n, 0) / g.total AS share, a.ou AS observed_uplift
        FROM grid g LEFT JOIN a USING (strategy, segment)),
r AS (SELECT strategy, segment, n, coalesce(observed_uplift, 0.0) AS observed_uplift, n * 0.5 AS impression_cost_saved,
             n * coalesce(observed_uplift, 0.0) * 20 AS value_forgone FROM seg WHERE segment IN ('sure_things', 'sleeping_dogs'))
SELECT strategy, segment, n, observed_uplift, impression_cost_saved, value_forgone, impression_cost_saved - value_forgone AS net_saving FROM r
UNION ALL
SELECT strategy, 'do_not_target_total', CAST(sum(n) AS BIGINT), NULL, sum(impression_cost_saved), sum(value_forgone),
       sum(impression_cost_saved - value_forgone) FROM r GROUP BY strategy
