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
), panel AS (
  SELECT CAST(NULL AS BIGINT) AS id, province, adcode, model, bodyType, regYear, regMonth,
         salesVolume, salesVolume AS label, false AS is_future, line_no AS seq, mt
  FROM history
  UNION ALL
  SELECT id, province, adcode, model, CAST(NULL AS VARCHAR), regYear, regMonth,
         CAST(NULL AS BIGINT), CAST(NULL AS BIGINT), true, id,
         CAST((regYear - 2016) * 12 + regMonth AS INTEGER)
  FROM forecast_requests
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
), jpanel AS (
  SELECT x.*, s.popularity, r.carCommentVolum, r.newsReplyVolum
  FROM panel x
  LEFT JOIN s_key s ON x.province IS NOT DISTINCT FROM s.province AND x.adcode = s.adcode
    AND x.model = s.model AND x.regYear = s.regYear AND x.regMonth = s.regMonth
  LEFT JOIN r_key r ON x.model = r.model AND x.regYear = r.regYear AND x.regMonth = r.regMonth
), bj AS (
  SELECT j.* EXCLUDE (bodyType), b.body AS bodyType FROM jpanel j LEFT JOIN (
    SELECT model, bodyType AS body FROM (
      SELECT model, bodyType, row_number() OVER (PARTITION BY model ORDER BY line_no) AS rn
      FROM monthly_sales) WHERE rn = 1) b USING (model)
), vals AS (
  SELECT adcode, model, mt, max(label) AS label, max(popularity) AS popularity, max(carCommentVolum) AS carCommentVolum, max(newsReplyVolum) AS newsReplyVolum FROM bj GROUP BY adcode, model, mt
), lagged AS (
  SELECT p.id, p.adcode, p.model, p.mt, any_value(p.label) AS label, any_value(p.regYear) AS regYear, any_value(p.regMonth) AS regMonth, any_value(p.bodyType) AS bodyType,
       max(CASE WHEN p.mt - v.mt = 1 THEN v.label END) AS shift_label_1,
       max(CASE WHEN p.mt - v.mt = 2 THEN v.label END) AS shift_label_2,
       max(CASE WHEN p.mt - v.mt = 3 THEN v.label END) AS shift_label_3,
       max(CASE WHEN p.mt - v.mt = 4 THEN v.label END) AS shift_label_4,
       max(CASE WHEN p.mt - v.mt = 5 THEN v.label END) AS shift_label_5,
       max(CASE WHEN p.mt - v.mt = 6 THEN v.label END) AS shift_label_6,
       max(CASE WHEN p.mt - v.mt = 7 THEN v.label END) AS shift_label_7,
       max(CASE WHEN p.mt - v.mt = 8 THEN v.label END) AS shift_label_8,
       max(CASE WHEN p.mt - v.mt = 9 THEN v.label END) AS shift_label_9,
       max(CASE WHEN p.mt - v.mt = 10 THEN v.label END) AS shift_label_10,
       max(CASE WHEN p.mt - v.mt = 11 THEN v.label END) AS shift_label_11,
       max(CASE WHEN p.mt - v.mt = 12 THEN v.label END) AS shift_label_12,
       max(CASE WHEN p.mt - v.mt = 1 THEN v.popularity END) AS shift_popularity_1,
       max(CASE WHEN p.mt - v.mt = 2 THEN v.popularity END) AS shift_popularity_2,
       max(CASE WHEN p.mt - v.mt = 3 THEN v.popularity END) AS shift_popularity_3,
       max(CASE WHEN p.mt - v.mt = 4 THEN v.popularity END) AS shift_popularity_4,
       max(CASE WHEN p.mt - v.mt = 5 THEN v.popularity END) AS shift_popularity_5,
       max(CASE WHEN p.mt - v.mt = 6 THEN v.popularity END) AS shift_popularity_6,
       max(CASE WHEN p.mt - v.mt = 7 THEN v.popularity END) AS shift_popularity_7,
       max(CASE WHEN p.mt - v.mt = 8 THEN v.popularity END) AS shift_popularity_8,
       max(CASE WHEN p.mt - v.mt = 9 THEN v.popularity END) AS shift_popularity_9,
       max(CASE WHEN p.mt - v.mt = 10 THEN v.popularity END) AS shift_popularity_10,
       max(CASE WHEN p.mt - v.mt = 11 THEN v.popularity END) AS shift_popularity_11,
       max(CASE WHEN p.mt - v.mt = 12 THEN v.popularity END) AS shift_popularity_12,
       max(CASE WHEN p.mt - v.mt = 1 THEN v.carCommentVolum END) AS shift_carCommentVolum_1,
       max(CASE WHEN p.mt - v.mt = 2 THEN v.carCommentVolum END) AS shift_carCommentVolum_2,
       max(CASE WHEN p.mt - v.mt = 3 THEN v.carCommentVolum END) AS shift_carCommentVolum_3,
       max(CASE WHEN p.mt - v.mt = 4 THEN v.carCommentVolum END) AS shift_carCommentVolum_4,
       max(CASE WHEN p.mt - v.mt = 5 THEN v.carCommentVolum END) AS shift_carCommentVolum_5,
       max(CASE WHEN p.mt - v.mt = 6 THEN v.carCommentVolum END) AS shift_carCommentVolum_6,
       max(CASE WHEN p.mt - v.mt = 1 THEN v.newsReplyVolum END) AS shift_newsReplyVolum_1,
       max(CASE WHEN p.mt - v.mt = 2 THEN v.newsReplyVolum END) AS shift_newsReplyVolum_2,
       max(CASE WHEN p.mt - v.mt = 3 THEN v.newsReplyVolum END) AS shift_newsReplyVolum_3,
       max(CASE WHEN p.mt - v.mt = 4 THEN v.newsReplyVolum END) AS shift_newsReplyVolum_4,
       max(CASE WHEN p.mt - v.mt = 5 THEN v.newsReplyVolum END) AS shift_newsReplyVolum_5,
       max(CASE WHEN p.mt - v.mt = 6 THEN v.newsReplyVolum END) AS shift_newsReplyVolum_6
  FROM bj p LEFT JOIN vals v
    ON v.adcode = p.adcode AND v.model = p.model AND v.mt BETWEEN p.mt - 12 AND p.mt - 1
  GROUP BY p.id, p.adcode, p.model, p.mt
), long AS (
  SELECT 'model' AS "column", model AS value, is_future, seq FROM bj
  UNION ALL SELECT 'bodyType', bodyType, is_future, seq FROM bj
), firsts AS (
  SELECT "column", value, is_future, seq FROM (
    SELECT *, row_number() OVER (PARTITION BY "column", value ORDER BY is_future, seq) AS rn
    FROM long WHERE value IS NOT NULL) WHERE rn = 1
), codes AS (
  SELECT "column", value, row_number() OVER (PARTITION BY "column" ORDER BY is_future, seq) - 1 AS code
  FROM firsts
)
SELECT l.id, l.adcode, l.model, l.mt, CAST(l.label AS DOUBLE) AS label,
  CAST([l.regYear, coalesce(l.shift_label_1, -1), coalesce(l.shift_label_2, -1), coalesce(l.shift_label_3, -1), coalesce(l.shift_label_4, -1), coalesce(l.shift_label_5, -1), coalesce(l.shift_label_6, -1), coalesce(l.shift_label_7, -1), coalesce(l.shift_label_8, -1), coalesce(l.shift_label_9, -1), coalesce(l.shift_label_10, -1), coalesce(l.shift_label_11, -1), coalesce(l.shift_label_12, -1), coalesce(l.shift_popularity_1, -1), coalesce(l.shift_popularity_2, -1), coalesce(l.shift_popularity_3, -1), coalesce(l.shift_popularity_4, -1), coalesce(l.shift_popularity_5, -1), coalesce(l.shift_popularity_6, -1), coalesce(l.shift_popularity_7, -1), coalesce(l.shift_popularity_8, -1), coalesce(l.shift_popularity_9, -1), coalesce(l.shift_popularity_10, -1), coalesce(l.shift_popularity_11, -1), coalesce(l.shift_popularity_12, -1), coalesce(l.shift_carCommentVolum_1, -1), coalesce(l.shift_carCommentVolum_2, -1), coalesce(l.shift_carCommentVolum_3, -1), coalesce(l.shift_carCommentVolum_4, -1), coalesce(l.shift_carCommentVolum_5, -1), coalesce(l.shift_carCommentVolum_6, -1), coalesce(l.shift_newsReplyVolum_1, -1), coalesce(l.shift_newsReplyVolum_2, -1), coalesce(l.shift_newsReplyVolum_3, -1), coalesce(l.shift_newsReplyVolum_4, -1), coalesce(l.shift_newsReplyVolum_5, -1), coalesce(l.shift_newsReplyVolum_6, -1),
        l.adcode, coalesce(cb.code, -1), coalesce(cm.code, -1), l.regMonth] AS DOUBLE[]) AS features
FROM lagged l
LEFT JOIN codes cb ON cb."column" = 'bodyType' AND cb.value = l.bodyType
LEFT JOIN codes cm ON cm."column" = 'model' AND cm.value = l.model
