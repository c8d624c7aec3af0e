"""Record layout shared by every stage."""

from pyspark.sql import types as T

# The nine record fields, in declared order.
FIELDS = [
    "entity",
    "event_type",
    "title",
    "start_date",
    "end_date",
    "venue_type",
    "venue",
    "city",
    "request_id",
]

# The business key of a record.
KEY = "request_id"

RECORD_SCHEMA = T.StructType([T.StructField(name, T.StringType(), True) for name in FIELDS])

# Arabic CSV header names of the registry exports, mapped in order to FIELDS.
HEADER_MAP = {
    "اسم الجهة الحكومية": "entity",
    "نوع الفعالية": "event_type",
    "عنوان الفعالية": "title",
    "تاريخ بداية الفعالية": "start_date",
    "تاريخ نهاية الفعالية": "end_date",
    "نوع الموقع": "venue_type",
    "موقع الفعالية": "venue",
    "المدينة": "city",
    "رقم الطلب": "request_id",
}

# Cell texts read as null from CSV, as the pandas CSV reader does by default;
# an empty cell is null as well.
CSV_NULL_TOKENS = [
    "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND",
    "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
]

SILVER_SCHEMA = T.StructType(
    [
        T.StructField("entity", T.StringType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("start_date", T.DateType()),
        T.StructField("end_date", T.DateType()),
        T.StructField("venue_type", T.StringType()),
        T.StructField("venue", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("request_id", T.StringType()),
        T.StructField("duration_days", T.IntegerType()),
    ]
)

SILVER_COLUMNS = [f.name for f in SILVER_SCHEMA.fields]

MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("msg_partition", T.IntegerType()),
        T.StructField("msg_offset", T.LongType()),
        T.StructField("msg_ts", T.TimestampType()),
        T.StructField("msg_key", T.BinaryType()),
        T.StructField("msg_value", T.BinaryType()),
    ]
)

# A message record is identified by these columns; replays repeat them.
MESSAGE_KEY = ["topic", "msg_partition", "msg_offset"]
