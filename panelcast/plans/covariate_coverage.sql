-- history: per series-month, the valid sales line with the largest line_no.
WITH valid AS (
  SELECT * FROM monthly_sales
  WHERE regMonth BETWEEN 1 AND 12 AND regYear BETWEEN 2016 AND 2017
    AND salesVolume IS NOT NULL AND salesVolume >= 0
), history AS (
  SELECT line_no, province, adcode, model, bodyType, regYear, regMonth, salesVolume, loaded_at,
         CAST((regYear - 2016) * 12 + regMonth AS INTEGER) AS mt
  FROM (SELECT *, row_number() OVER (PARTITION BY adcode, model, regYear, regMonth
                                     ORDER BY line_no DESC) AS rn FROM valid)
  WHERE rn = 1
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
), j AS (
  SELECT x.mt, s.popularity, r.carCommentVolum, r.newsReplyVolum FROM history x
  LEFT JOIN s_key s ON x.province IS NOT DISTINCT FROM s.province AND x.adcode = s.adcode
    AND x.model = s.model AND x.regYear = s.regYear AND x.regMonth = s.regMonth
  LEFT JOIN r_key r ON x.model = r.model AND x.regYear = r.regYear AND x.regMonth = r.regMonth
)
SELECT mt, count(*) AS n_rows, avg(CASE WHEN popularity IS NOT NULL THEN 1.0 ELSE 0.0 END) AS share_popularity,
       avg(CASE WHEN carCommentVolum IS NOT NULL THEN 1.0 ELSE 0.0 END) AS share_comment,
       avg(CASE WHEN newsReplyVolum IS NOT NULL THEN 1.0 ELSE 0.0 END) AS share_reply
FROM j GROUP BY mt
