-- exact search shares per car model; the approximate answer must agree within its bound.
WITH t AS (SELECT sum(popularity) AS total FROM search_volume WHERE popularity IS NOT NULL)
SELECT model, sum(popularity) / (SELECT total FROM t) AS approx_share
FROM search_volume WHERE popularity IS NOT NULL GROUP BY model
HAVING sum(popularity) / (SELECT total FROM t) >= 0.01
