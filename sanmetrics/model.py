"""Constants shared by all jobs: keys, metric names, time limits and schemas."""

from datetime import timedelta

DEVICE_KEY = ("device_type", "serial")
PORT_KEY = ("device_type", "serial", "component")
SERIES_KEY = ("device_type", "serial", "metric", "component")
# The timestamp comes first because Spark compares the first sort key fastest, and device type
# has low cardinality.
SAMPLE_KEY = ("ts", *SERIES_KEY)

# Series key in the raw table and its summaries: serial, short metric code and component.
RAW_SERIES_KEY = ("ctrl_unum", "flag_nm", "cols_nm")
RAW_KEY = ("check_date", *RAW_SERIES_KEY)

ARRAY = "array"
SWITCH = "switch"

IOPS = "Port_IOPS"
KBPS = "Port_KBPS"
RESPONSE = "Port_Response"
PROCESSOR = "PHY_Short_MP"
WRITE_PENDING = "PHY_Short_Write_Pending_Rate"
THROUGHPUT = "throughput"
CRC = "CRC"
RX_POWER = "SFP_RX"

PORT_METRICS = (IOPS, KBPS, RESPONSE)
TRAFFIC_METRICS = (IOPS, KBPS, THROUGHPUT)
UTILIZATION_METRICS = (PROCESSOR, WRITE_PENDING)

# Codes that identify the main array metrics in the raw table and the series buffer.
SHORT_CODES = {
    PROCESSOR: "MP",
    WRITE_PENDING: "WP",
    IOPS: "PI",
    KBPS: "PK",
    RESPONSE: "PR",
}

# The response time that an array reports for a port without traffic.
IDLE_SENTINEL = -3
SERIAL_WIDTH = 20

MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

POLL_INTERVAL = timedelta(minutes=5)
# Grace period for late samples after an hour ends.
HOUR_GRACE = timedelta(minutes=5)
# How long a buffered series is retained after its last write.
SERIES_TTL = timedelta(hours=48)

ENTRIES_TYPE = "array<struct<field: string, value_raw: string>>"
SERIES_SCHEMA = "device_type string, serial string, metric string, component string"
WRITE_SCHEMA = (
    f"seq bigint, {SERIES_SCHEMA}, ts timestamp, value_raw string, written_at timestamp"
)
RAW_KEY_SCHEMA = "check_date string, ctrl_unum string, flag_nm string, cols_nm string"
RAW_SCHEMA = f"{RAW_KEY_SCHEMA}, cols_value string"
SUMMARY_SCHEMA = (
    f"{RAW_KEY_SCHEMA}, cols_value_max string, cols_value_max_datetime string, "
    "cols_value_avg string"
)
RECORD_SCHEMA = (
    "ins_date string, check_date string, device_type string, flag_1 string, flag_2 string, "
    "flag_3 string, flag_4 string, cols_value_max double, cols_value_avg double, "
    "cols_max_date string, mdb_key string"
)
