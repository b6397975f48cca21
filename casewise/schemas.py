"""Fixed schemas of the raw inputs and the two warehouse tables."""

from pyspark.sql import types as T

# Cleaned log rows, in warehouse column order.
LOG_COLUMNS = [
    "timestamp", "log_level", "component", "ticket_id", "session_id", "ip",
    "response_time", "cpu", "event_type", "error", "user_agent", "message", "debug",
]

SUPPORT_LOGS = T.StructType([
    T.StructField("timestamp", T.TimestampNTZType()),
    T.StructField("log_level", T.StringType()),
    T.StructField("component", T.StringType()),
    T.StructField("ticket_id", T.StringType()),
    T.StructField("session_id", T.StringType()),
    T.StructField("ip", T.StringType()),
    T.StructField("response_time", T.LongType()),
    T.StructField("cpu", T.DoubleType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("error", T.BooleanType()),
    T.StructField("user_agent", T.StringType()),
    T.StructField("message", T.StringType()),
    T.StructField("debug", T.StringType()),
])

# Cleaned log rows with their lineage column, as written per source file.
CLEANED_LOGS = T.StructType([T.StructField("source_file", T.StringType())] + SUPPORT_LOGS.fields)

TICKET_COLUMNS = [
    "ticket_id", "created_at", "resolved_at", "agent", "priority",
    "num_interactions", "issue_category", "channel", "status",
]

SUPPORT_TICKETS = T.StructType([
    T.StructField("ticket_id", T.StringType()),
    T.StructField("created_at", T.TimestampNTZType()),
    T.StructField("resolved_at", T.TimestampNTZType()),
    T.StructField("agent", T.StringType()),
    T.StructField("priority", T.StringType()),
    T.StructField("num_interactions", T.LongType()),
    T.StructField("issue_category", T.StringType()),
    T.StructField("channel", T.StringType()),
    T.StructField("status", T.StringType()),
])

# Output of the ticket cleaning job: the interaction count stays int until loaded.
CLEANED_TICKETS = T.StructType([
    f if f.name != "num_interactions" else T.StructField("num_interactions", T.IntegerType())
    for f in SUPPORT_TICKETS.fields
])

# The operational ticket table as extracted: ten nullable text columns.
RAW_TICKET_COLUMNS = [
    "ticket_id", "created_at", "resolved_at", "agent", "priority",
    "num_interactions", "IssUeCat", "channel", "status", "agent_feedback",
]
RAW_TICKETS = T.StructType([T.StructField(c, T.StringType()) for c in RAW_TICKET_COLUMNS])

# One upload of a raw daily log file.
LOG_UPLOADS = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("object_key", T.StringType()),
    T.StructField("uploaded_at", T.TimestampNTZType()),
    T.StructField("content", T.StringType()),
])

OBJECT_EVENTS = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("event_time", T.TimestampNTZType()),
    T.StructField("event_name", T.StringType()),
    T.StructField("bucket", T.StringType()),
    T.StructField("object_key", T.StringType()),
    T.StructField("size_bytes", T.LongType()),
])

# Declared text lengths of the warehouse tables; longer values fail a load.
SUPPORT_LOGS_LENGTHS = {
    "log_level": 20, "component": 100, "ticket_id": 50, "session_id": 50, "ip": 45,
    "event_type": 50, "user_agent": 300, "message": 1000, "debug": 1000,
}
SUPPORT_TICKETS_LENGTHS = {
    "ticket_id": 50, "agent": 100, "priority": 20, "issue_category": 100,
    "channel": 50, "status": 20,
}
