-- Pearson correlation of every ordered feature pair over rows where both values are finite.
WITH v AS (SELECT * FROM trial_users WHERE treatment IN (0, 1) AND visit IN (0, 1)),
d AS (SELECT DISTINCT * FROM v),
u AS (SELECT * FROM d WHERE user_id IN (SELECT user_id FROM d GROUP BY user_id HAVING count(*) = 1)),
ur AS (SELECT row_number() OVER () AS rid, * FROM u),
l AS (SELECT rid, k.feature, k.x FROM ur, LATERAL (SELECT unnest(['f0','f1','f2','f3','f4','f5','f6','f7','f8','f9','f10','f11']) AS feature, unnest([f0,f1,f2,f3,f4,f5,f6,f7,f8,f9,f10,f11]) AS x) k),
f AS (SELECT rid, feature, x FROM l WHERE x IS NOT NULL AND NOT isnan(x) AND NOT isinf(x)),
p AS (SELECT a.feature AS feature_a, b.feature AS feature_b, count(*) AS n, corr(a.x, b.x) AS r
      FROM f a JOIN f b USING (rid) GROUP BY 1, 2)
SELECT feature_a, feature_b, CAST(n AS BIGINT) AS n_pairs, CASE WHEN n >= 2 AND NOT isnan(r) THEN r END AS correlation FROM p
