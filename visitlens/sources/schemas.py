"""Declared schemas of the inputs.

Every reader uses one of these instead of schema inference, which would cost an extra
pass over the data and could change types from file to file.
"""

from __future__ import annotations

from pyspark.sql import types as T

RATINGS = T.StructType(
    [
        T.StructField("user_id", T.StringType()),
        T.StructField("film_id", T.StringType()),
        T.StructField("rating", T.StringType()),
        T.StructField("ts", T.LongType()),
    ]
)

CLICK_LOG = T.StructType(
    [
        T.StructField("uid", T.StringType()),
        T.StructField("ts", T.StringType()),
        T.StructField("url", T.StringType()),
    ]
)

COHORT_DOCUMENT = T.StructType([T.StructField("autousers", T.ArrayType(T.StringType()))])

VISIT = T.StructType(
    [T.StructField("url", T.StringType()), T.StructField("timestamp", T.LongType())]
)

WEBLOGS = T.StructType(
    [T.StructField("uid", T.StringType()), T.StructField("visits", T.ArrayType(VISIT))]
)

LABELLED_WEBLOGS = T.StructType(
    [
        T.StructField("uid", T.StringType()),
        T.StructField("gender_age", T.StringType()),
        T.StructField("visits", T.ArrayType(VISIT)),
    ]
)

DATED_WEBLOGS = T.StructType(
    [
        T.StructField("uid", T.StringType()),
        T.StructField("date", T.LongType()),
        T.StructField("visits", T.ArrayType(VISIT)),
    ]
)

# The six fields of a shop event message, in message order.
SHOP_EVENT = T.StructType(
    [
        T.StructField("event_type", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("item_id", T.StringType()),
        T.StructField("item_price", T.LongType()),
        T.StructField("uid", T.StringType()),
        T.StructField("timestamp", T.LongType()),
    ]
)

ROUTED_EVENT = T.StructType(SHOP_EVENT.fields + [T.StructField("date", T.StringType())])

MESSAGE = T.StructType(
    [
        T.StructField("kafka_partition", T.IntegerType()),
        T.StructField("kafka_offset", T.LongType()),
        T.StructField("kafka_ts", T.TimestampType()),
        T.StructField("value", T.StringType()),
    ]
)

CLIENTS = T.StructType(
    [
        T.StructField("uid", T.StringType()),
        T.StructField("gender", T.StringType()),
        T.StructField("age", T.IntegerType()),
    ]
)

DOMAIN_CATEGORIES = T.StructType(
    [T.StructField("domain", T.StringType()), T.StructField("category", T.StringType())]
)
