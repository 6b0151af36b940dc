"""Declared schemas of the raw inputs.

Readers take these explicitly so that no job pays for an inference pass over the data
and so that a stray value never changes a column's type.
"""

from pyspark.sql import types as T

# The 13 fields of an order version, in export order.
ORDER_FIELDS = [
    ("order_id", T.StringType()),
    ("customer_id", T.StringType()),
    ("merchant_id", T.StringType()),
    ("order_created_at", T.StringType()),
    ("order_total_amount", T.DoubleType()),
    ("items", T.StringType()),
    ("origin_platform", T.StringType()),
    ("order_scheduled", T.BooleanType()),
    ("order_scheduled_date", T.StringType()),
    ("delivery_address_city", T.StringType()),
    ("delivery_address_state", T.StringType()),
    ("delivery_address_zip_code", T.StringType()),
    ("merchant_timezone", T.StringType()),
]
ORDER_COLUMNS = [name for name, _ in ORDER_FIELDS]
ORDER_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in ORDER_FIELDS])

# The six order columns the readout works on.
CLEAN_ORDER_COLUMNS = [
    "customer_id",
    "items",
    "merchant_id",
    "order_created_at",
    "order_id",
    "order_total_amount",
]

FEED_SCHEMA = T.StructType(
    [
        T.StructField("feed_file", T.StringType(), True),
        T.StructField("line_no", T.LongType(), True),
        T.StructField("arrived_at", T.TimestampType(), True),
        T.StructField("line", T.StringType(), True),
    ]
)

MERCHANT_COLUMNS = [
    "id",
    "created_at",
    "enabled",
    "price_range",
    "average_ticket",
    "takeout_time",
    "delivery_time",
    "minimum_order_value",
    "merchant_zip_code",
    "merchant_city",
    "merchant_state",
    "merchant_country",
]
MERCHANT_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in MERCHANT_COLUMNS])

CONSUMER_COLUMNS = [
    "customer_id",
    "language",
    "created_at",
    "active",
    "customer_name",
    "customer_phone_area",
    "customer_phone_number",
]
CONSUMER_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in CONSUMER_COLUMNS])

ASSIGNMENT_SCHEMA = T.StructType(
    [
        T.StructField("customer_id", T.StringType(), True),
        T.StructField("is_target", T.StringType(), True),
    ]
)

ARCHIVE_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType(), True),
        T.StructField("modification_time", T.TimestampType(), True),
        T.StructField("length", T.LongType(), True),
        T.StructField("content", T.BinaryType(), True),
    ]
)

PARSED_FEED_SCHEMA = T.StructType(FEED_SCHEMA.fields[:3] + ORDER_SCHEMA.fields)

QUARANTINE_SCHEMA = T.StructType(
    FEED_SCHEMA.fields + [T.StructField("reason", T.StringType(), True)]
)
