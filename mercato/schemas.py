"""Column layouts shared by the whole warehouse."""

from pyspark.sql import types as T

# Kafka record layout of a topic message, as Spark's Kafka source exposes it.
TOPIC_RECORD = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
])

# The five order milestones, in life-cycle order.
MILESTONES = [
    "order_purchase_timestamp",
    "order_approved_at",
    "order_delivered_carrier_date",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
]

ORDER_TEXT_FIELDS = ["order_id", "customer_id", "order_status"]

# The payload fields the clean order table keeps, read as text.
ORDER_FIELDS = T.StructType([T.StructField(c, T.StringType()) for c in ORDER_TEXT_FIELDS + MILESTONES])

# Every field of an order message is read as text; unknown fields are ignored.
ORDER_PAYLOAD = T.StructType(
    [T.StructField(c, T.StringType()) for c in ORDER_TEXT_FIELDS + MILESTONES]
    + [T.StructField("ingestion_timestamp", T.StringType()), T.StructField("source", T.StringType())]
)

BRONZE_COLUMNS = [
    "order_id", "raw_payload", "topic", "partition", "offset",
    "kafka_timestamp", "ingestion_timestamp", "source_system",
]

BRONZE = T.StructType([
    T.StructField("order_id", T.StringType()),
    T.StructField("raw_payload", T.StringType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("kafka_timestamp", T.TimestampType()),
    T.StructField("ingestion_timestamp", T.TimestampType()),
    T.StructField("source_system", T.StringType()),
])

SILVER_COLUMNS = ORDER_TEXT_FIELDS + MILESTONES + ["kafka_timestamp", "ingestion_timestamp", "layer"]

SILVER = T.StructType(
    [T.StructField(c, T.StringType()) for c in ORDER_TEXT_FIELDS]
    + [T.StructField(c, T.TimestampType()) for c in MILESTONES]
    + [T.StructField("kafka_timestamp", T.TimestampType()),
       T.StructField("ingestion_timestamp", T.TimestampType()),
       T.StructField("layer", T.StringType())]
)

# Header-CSV extracts; every column is text.
EXTRACT_COLUMNS = {
    "order_extract": ORDER_TEXT_FIELDS + MILESTONES,
    "order_line_extract": ["order_id", "order_item_id", "product_id", "seller_id",
                           "shipping_limit_date", "price", "freight_value"],
    "customer_extract": ["customer_id", "customer_unique_id", "customer_zip_code_prefix",
                         "customer_city", "customer_state"],
    "product_extract": ["product_id", "product_category_name", "product_name_length",
                        "product_description_length", "product_photos_qty", "product_weight_g",
                        "product_length_cm", "product_height_cm", "product_width_cm"],
    "seller_extract": ["seller_id", "seller_zip_code_prefix", "seller_city", "seller_state"],
    "category_translation": ["product_category_name", "product_category_name_english"],
}


def extract_schema(name: str) -> T.StructType:
    return T.StructType([T.StructField(c, T.StringType()) for c in EXTRACT_COLUMNS[name]])


# Order statuses the warehouse accepts (case-sensitive).
VALID_STATUSES = ["delivered", "shipped", "canceled", "processing",
                  "unavailable", "invoiced", "approved", "created"]

MONEY = T.DecimalType(18, 2)

# Warehouse text column limits in characters, per star table.
LENGTH_LIMITS = {
    "dim_customer": {"customer_id": 50, "customer_unique_id": 50, "customer_zip_code": 10,
                     "customer_city": 100, "customer_state": 5},
    "dim_product": {"product_id": 50, "product_category_name": 100,
                    "product_category_name_english": 100},
    "dim_seller": {"seller_id": 50, "seller_zip_code": 10, "seller_city": 100, "seller_state": 5},
    "fact_orders": {"order_id": 50, "customer_id": 50, "order_status": 20},
    "fact_order_items": {"order_id": 50, "product_id": 50, "seller_id": 50},
}

# Primary key of each star table.
PRIMARY_KEYS = {
    "dim_customer": "customer_id",
    "dim_product": "product_id",
    "dim_seller": "seller_id",
    "dim_date": "date_id",
    "fact_orders": "order_id",
    "fact_order_items": "id",
}

STAR_TABLES = ["dim_customer", "dim_product", "dim_seller", "dim_date", "fact_orders", "fact_order_items"]

# Columns and types that the star tables are published with.
STAR_COLUMNS = {
    "dim_customer": "customer_id string, customer_unique_id string, customer_zip_code string, customer_city string, "
                    "customer_state string, created_at timestamp",
    "dim_product": "product_id string, product_category_name string, product_category_name_english string, "
                   "product_weight_g float, product_length_cm float, product_height_cm float, product_width_cm float, "
                   "created_at timestamp",
    "dim_seller": "seller_id string, seller_zip_code string, seller_city string, seller_state string, created_at timestamp",
    "dim_date": "date_id date, year int, month int, day int, quarter int, day_of_week int, is_weekend boolean",
    "fact_orders": "order_id string, customer_id string, order_status string, order_purchase_timestamp timestamp, "
                   "order_approved_at timestamp, order_delivered_carrier_date timestamp, "
                   "order_delivered_customer_date timestamp, order_estimated_delivery_date timestamp, total_items int, "
                   "total_amount decimal(18,2), total_freight decimal(18,2), ingestion_timestamp timestamp, created_at timestamp",
    "fact_order_items": "id bigint, order_id string, product_id string, seller_id string, item_sequence int, "
                        "price decimal(18,2), freight_value decimal(18,2), created_at timestamp",
}
