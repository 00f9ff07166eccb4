-- Null share and mean of every lag: rows the learner is fitted on against requested rows.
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
), vals AS (
  SELECT adcode, model, mt, name, max(value) AS value
  FROM (UNPIVOT (SELECT adcode, model, mt, label, popularity, carCommentVolum, newsReplyVolum FROM jpanel)
        ON label, popularity, carCommentVolum, newsReplyVolum INTO NAME name VALUE value)
  GROUP BY ALL
), lags AS (
  SELECT name, k FROM (VALUES ('label', 12), ('popularity', 12), ('carCommentVolum', 6), ('newsReplyVolum', 6)) t(name, n),
                      range(1, 13) r(k) WHERE k <= n
), members AS (
  SELECT adcode, model, mt, CASE WHEN is_future THEN mt ELSE 0 END AS part
  FROM panel WHERE is_future OR mt BETWEEN 13 AND 24
), stats AS (
  SELECT part, l.name, l.k, 1 - count(v.value) / count(*) AS null_share, avg(v.value) AS mean
  FROM members p CROSS JOIN lags l
  LEFT JOIN vals v ON v.adcode = p.adcode AND v.model = p.model AND v.mt = p.mt - l.k AND v.name = l.name
  GROUP BY ALL
)
SELECT CAST(t.m AS INTEGER) AS target, 'shift_' || f.name || '_' || f.k AS feature,
       f.null_share AS fit_null_share, f.mean AS fit_mean,
       s.null_share AS target_null_share, s.mean AS target_mean
FROM stats f CROSS JOIN range(25, 29) AS t(m)
LEFT JOIN stats s ON s.part = t.m AND s.name = f.name AND s.k = f.k
WHERE f.part = 0 AND NOT (f.name = 'label' AND f.k < t.m - 24)
