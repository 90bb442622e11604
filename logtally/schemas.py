"""Schemas and constants shared by every layer."""

from pyspark.sql import types as T

# Text layout of one log line: date and time, level, center, content.
LINE_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSS"
LEVEL_WIDTH = 6
CENTER_WIDTH = 9

# Levels and centers the synthetic log maker draws from, in draw order.
LEVELS = ("INFO", "WARN", "FATAL", "DEBUG", "ERROR")
CENTERS = ("Istanbul", "Tokyo", "Moscow", "Beijing", "London")

# The chart's five series, in chart order.
CHART_CENTERS = ("Tokyo", "Beijing", "Istanbul", "London", "Moscow")

# Levels that count as errors.
ERROR_LEVELS = ("ERROR", "FATAL")

# Archive limits: level and center are varchar(50), measured in code points.
ARCHIVE_MAX_CHARS = 50

# Streaming totals defaults.
WINDOW = "10 minutes"
WINDOW_SECONDS = 600
WATERMARK_DELAY = "1 second"
WATERMARK_DELAY_SECONDS = 1

# Rows per exported text file (the generator's file roll size).
ROWS_PER_FILE = 3226

LINE = T.StructType([T.StructField("value", T.StringType())])

RECORD = T.StructType(
    [
        T.StructField("time", T.StringType()),
        T.StructField("logLevel", T.StringType()),
        T.StructField("center", T.StringType()),
        T.StructField("content", T.StringType()),
    ]
)

RECORD_FIELDS = tuple(f.name for f in RECORD.fields)

TOTAL = T.StructType(
    [
        T.StructField("start", T.TimestampType()),
        T.StructField("end", T.TimestampType()),
        T.StructField("center", T.StringType()),
        T.StructField("log_count", T.LongType()),
    ]
)

ARCHIVE = T.StructType(
    [
        T.StructField("log_time_stamp", T.TimestampNTZType()),
        T.StructField("log_level", T.StringType()),
        T.StructField("log_center", T.StringType()),
        T.StructField("log_content", T.StringType()),
    ]
)

ARCHIVE_COLUMNS = tuple(f.name for f in ARCHIVE.fields)

# Raw topic messages as stored in a directory topic or read from Kafka.
MESSAGE = T.StructType(
    [
        T.StructField("offset", T.LongType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("published_at", T.TimestampType()),
        T.StructField("value", T.StringType()),
    ]
)
