-- one row per search key whose rows agree once exact repeats collapse.
WITH d AS (SELECT DISTINCT * FROM search_volume WHERE regMonth BETWEEN 1 AND 12 AND regYear BETWEEN 2016 AND 2017)
SELECT province, adcode, model, regYear, regMonth, min(popularity) AS popularity
FROM d GROUP BY province, adcode, model, regYear, regMonth HAVING count(*) = 1
