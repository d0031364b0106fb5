"""Schemas of the order data sets.

All keys are strings: customer ids carry leading zeros that numeric types
would lose. Money is a double, as the producers send it.
"""

from pyspark.sql import types as T

ORDER_LINE = T.StructType(
    [
        T.StructField("product_id", T.StringType()),
        T.StructField("volume", T.IntegerType()),
        T.StructField("price", T.DoubleType()),
    ]
)

# One order as produced: the schema of the JSON-lines history and of the
# topic payload.
ORDER = T.StructType(
    [
        T.StructField("order_id", T.StringType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("order_lines", T.ArrayType(ORDER_LINE)),
        T.StructField("amount", T.DoubleType()),
        T.StructField("timestamp", T.TimestampType()),
    ]
)

# The payload as it is read off the wire: the event time stays text so that
# only ISO-8601 date-times are accepted (see functions.orders.event_time).
ORDER_WIRE = T.StructType(
    [
        T.StructField("order_id", T.VariantType()),
        T.StructField("customer_id", T.VariantType()),
        T.StructField("order_lines", T.ArrayType(ORDER_LINE)),
        T.StructField("amount", T.DoubleType()),
        T.StructField("timestamp", T.StringType()),
    ]
)

# Header fields only: parsing with this schema skips materialising the lines.
ORDER_HEADER_WIRE = T.StructType([f for f in ORDER_WIRE.fields if f.name != "order_lines"])

# The payload with every leaf kept as raw JSON text, used by validation to
# tell a missing field from a badly typed one.
ORDER_TEXT = T.StructType(
    [
        T.StructField("order_id", T.StringType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("order_lines", T.StringType()),
        T.StructField("amount", T.StringType()),
        T.StructField("timestamp", T.StringType()),
    ]
)

# Record layout of a message topic, as Spark's Kafka source returns it.
TOPIC_RECORD = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

# The order-industry fact table: one row per order and industry of its
# customer, partitioned by the UTC date of the order.
FACT_COLUMNS = ["order_id", "customer_id", "timestamp", "date", "amount", "industry"]
FACT = T.StructType(
    [
        T.StructField("order_id", T.StringType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("date", T.DateType()),
        T.StructField("amount", T.DoubleType()),
        T.StructField("industry", T.StringType()),
    ]
)

# A customer delivery with every field as text, plus the delivery time.
CUSTOMER_DELIVERY = T.StructType(
    [
        T.StructField("customer_id", T.StringType()),
        T.StructField("company_name", T.StringType()),
        T.StructField("specialized_industries", T.StringType()),
        T.StructField("delivered_at", T.TimestampType()),
    ]
)

# The product catalog as delivered, every field as text.
PRODUCT_TEXT = T.StructType(
    [
        T.StructField("product_id", T.StringType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("price", T.StringType()),
    ]
)

# The ten industries a customer can specialise in, in their numbered order.
INDUSTRIES = [
    "Agriculture",
    "Colours",
    "Cleaning",
    "Construction",
    "Cosmetics",
    "Food",
    "Lubricants",
    "Oil&Gas",
    "Pharmaceuticals",
    "Polymer",
]
