"""Explicit schemas of the inputs. Tables are never read with schema inference."""

from pyspark.sql import types as T

# One delivered behaviour event, as parsed from the CSV feed, plus the landing time of
# the file that carried it.
USER_BEHAVIOR = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("item_id", T.LongType()),
        T.StructField("category_id", T.IntegerType()),
        T.StructField("behavior", T.StringType()),
        T.StructField("ts", T.LongType()),
        T.StructField("landed_at", T.TimestampType()),
    ]
)

# The five typed fields of one line of the headerless behaviour CSV, in file order.
BEHAVIOR_CSV_FIELDS = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("item_id", T.LongType()),
        T.StructField("category_id", T.IntegerType()),
        T.StructField("behavior", T.StringType()),
        T.StructField("ts", T.LongType()),
    ]
)

# Raw lines of the behaviour CSV files: one row per physical line.
BEHAVIOR_CSV_LINES = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

# One received text line with its arrival time and sending connection.
TEXT_LINES = T.StructType(
    [
        T.StructField("arrival_time", T.TimestampType()),
        T.StructField("channel", T.StringType()),
        T.StructField("value", T.StringType()),
    ]
)

TABLE_SCHEMAS = {
    "user_behavior": USER_BEHAVIOR,
    "behavior_csv": BEHAVIOR_CSV_LINES,
    "text_lines": TEXT_LINES,
}
