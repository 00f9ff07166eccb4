-- valid sales lines: history months with a non-negative volume.
WITH valid AS (
  SELECT * FROM monthly_sales
  WHERE regMonth BETWEEN 1 AND 12 AND regYear BETWEEN 2016 AND 2017
    AND salesVolume IS NOT NULL AND salesVolume >= 0
), s_rows AS (SELECT DISTINCT * FROM search_volume)
, s_key AS (
  SELECT province, adcode, model, regYear, regMonth, count(*) = 1 AS single,
         CASE WHEN count(*) = 1 THEN min(popularity) END AS popularity
  FROM s_rows GROUP BY province, adcode, model, regYear, regMonth
), r_rows AS (SELECT DISTINCT * FROM user_replies)
, r_key AS (
  SELECT model, regYear, regMonth, count(*) = 1 AS single,
         CASE WHEN count(*) = 1 THEN min(carCommentVolum) END AS carCommentVolum,
         CASE WHEN count(*) = 1 THEN min(newsReplyVolum) END AS newsReplyVolum
  FROM r_rows GROUP BY model, regYear, regMonth
)
SELECT x.line_no, x.adcode, x.model, x.regYear, x.regMonth, x.salesVolume, s.popularity,
       r.carCommentVolum, r.newsReplyVolum
FROM valid x
  LEFT JOIN s_key s ON x.province IS NOT DISTINCT FROM s.province AND x.adcode = s.adcode
    AND x.model = s.model AND x.regYear = s.regYear AND x.regMonth = s.regMonth
  LEFT JOIN r_key r ON x.model = r.model AND x.regYear = r.regYear AND x.regMonth = r.regMonth
