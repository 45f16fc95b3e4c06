"""Column names and schemas shared by every job."""

from pyspark.sql import types as T

USER = "userId"
ITEM = "movieId"
RATING = "rating"
TS = "ts"

TRIPLE = [USER, ITEM, RATING]

RATINGS_SCHEMA = T.StructType(
    [
        T.StructField(USER, T.LongType(), False),
        T.StructField(ITEM, T.LongType(), False),
        T.StructField(RATING, T.DoubleType(), True),
    ]
)

RATINGS_TABLE_SCHEMA = T.StructType(
    [
        T.StructField(USER, T.LongType(), True),
        T.StructField(ITEM, T.LongType(), True),
        T.StructField(RATING, T.DoubleType(), True),
        T.StructField(TS, T.LongType(), True),
    ]
)

EVENT_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.LongType(), True),
        T.StructField(USER, T.LongType(), True),
        T.StructField(ITEM, T.LongType(), True),
        T.StructField(RATING, T.DoubleType(), True),
        T.StructField("event_time", T.TimestampType(), True),
        T.StructField("arrival_time", T.TimestampType(), True),
        T.StructField("client", T.StringType(), True),
    ]
)

UPLOAD_SCHEMA = T.StructType(
    [
        T.StructField("upload_id", T.LongType(), True),
        T.StructField("uploaded_at", T.TimestampType(), True),
        T.StructField("line_no", T.LongType(), True),
        T.StructField("value", T.StringType(), True),
    ]
)
