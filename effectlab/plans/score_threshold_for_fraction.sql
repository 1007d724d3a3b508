-- Score cut-off targeting the top share f per strategy: linear-interpolated quantile at 1 - f on the test split.
WITH l AS (
  SELECT 'random' AS strategy, treatment, outcome, random AS score FROM score_sheet WHERE split = 'test'
  UNION ALL SELECT 'response_model', treatment, outcome, response_model FROM score_sheet WHERE split = 'test'
  UNION ALL SELECT 's_learner', treatment, outcome, s_learner FROM score_sheet WHERE split = 'test'
  UNION ALL SELECT 't_learner', treatment, outcome, t_learner FROM score_sheet WHERE split = 'test'
  UNION ALL SELECT 'x_learner', treatment, outcome, x_learner FROM score_sheet WHERE split = 'test'
  UNION ALL SELECT 'class_transformation', treatment, outcome, class_transformation FROM score_sheet WHERE split = 'test'
  UNION ALL SELECT 'causal_forest', treatment, outcome, causal_forest FROM score_sheet WHERE split = 'test'),
f AS (SELECT * FROM l WHERE score IS NOT NULL AND NOT isnan(score))
SELECT strategy, CAST(0.1 AS DOUBLE) AS fraction, quantile_cont(score, 0.9) AS threshold FROM f GROUP BY strategy
UNION ALL SELECT strategy, 0.2, quantile_cont(score, 0.8) FROM f GROUP BY strategy
UNION ALL SELECT strategy, 0.3, quantile_cont(score, 0.7) FROM f GROUP BY strategy
UNION ALL SELECT strategy, 0.5, quantile_cont(score, 0.5) FROM f GROUP BY strategy
