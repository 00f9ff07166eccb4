-- one row per car model and month whose rows agree once exact repeats collapse.
WITH d AS (SELECT DISTINCT * FROM user_replies WHERE regMonth BETWEEN 1 AND 12 AND regYear BETWEEN 2016 AND 2017)
SELECT model, regYear, regMonth, min(carCommentVolum) AS carCommentVolum, min(newsReplyVolum) AS newsReplyVolum
FROM d GROUP BY model, regYear, regMonth HAVING count(*) = 1
