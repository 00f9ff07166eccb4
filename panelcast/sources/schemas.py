"""Declared schemas of the four input feeds.

Feeds are always read with these schemas, never with inferred ones, so a
malformed file fails loudly or yields nulls instead of silently changing
column types.
"""

from pyspark.sql import types as T

SALES = T.StructType([
    T.StructField("line_no", T.LongType()),
    T.StructField("province", T.StringType()),
    T.StructField("adcode", T.IntegerType()),
    T.StructField("model", T.StringType()),
    T.StructField("bodyType", T.StringType()),
    T.StructField("regYear", T.IntegerType()),
    T.StructField("regMonth", T.IntegerType()),
    T.StructField("salesVolume", T.LongType()),
    T.StructField("loaded_at", T.TimestampType()),
])

SEARCH = T.StructType([
    T.StructField("province", T.StringType()),
    T.StructField("adcode", T.IntegerType()),
    T.StructField("model", T.StringType()),
    T.StructField("regYear", T.IntegerType()),
    T.StructField("regMonth", T.IntegerType()),
    T.StructField("popularity", T.LongType()),
])

REPLIES = T.StructType([
    T.StructField("model", T.StringType()),
    T.StructField("regYear", T.IntegerType()),
    T.StructField("regMonth", T.IntegerType()),
    T.StructField("carCommentVolum", T.LongType()),
    T.StructField("newsReplyVolum", T.LongType()),
])

REQUESTS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("province", T.StringType()),
    T.StructField("adcode", T.IntegerType()),
    T.StructField("model", T.StringType()),
    T.StructField("regYear", T.IntegerType()),
    T.StructField("regMonth", T.IntegerType()),
])

# Table name -> schema, in the order the job reads them.
FEEDS = {
    "monthly_sales": SALES,
    "search_volume": SEARCH,
    "user_replies": REPLIES,
    "forecast_requests": REQUESTS,
}

# Registrations of the requested months, which arrive later and are only read to score or extend a forecast.
ACTUALS = "actual_sales"
