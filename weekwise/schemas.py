"""Fixed schemas of the landing, state and file-drop tables.

Tables are always read with these schemas, never inferred, so a file with a
missing or renamed column fails loudly instead of producing NULLs downstream.
Timestamps carry no zone (``timestamp_ntz``) so dates do not depend on the
session time zone.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_TYPES: dict[str, DataType] = {
    "string": StringType(),
    "bigint": LongType(),
    "int": IntegerType(),
    "double": DoubleType(),
    "boolean": BooleanType(),
    "date": DateType(),
    "timestamp_ntz": TimestampNTZType(),
    "decimal(38,0)": DecimalType(38, 0),
    "decimal(38,1)": DecimalType(38, 1),
}


def columns(spec: str) -> StructType:
    """A nullable schema from ``"name type, name type, ..."`` with the types used here."""
    fields = []
    for item in spec.replace("decimal(38, ", "decimal(38,").split(", "):
        name, type_name = item.strip().split(" ", 1)
        fields.append(StructField(name, _TYPES[type_name.strip()], True))
    return StructType(fields)

RAW_AGENT_EVENTS = columns(
    "raw_event_id bigint, account_id string, job_id string, agent_id string, job_status string, "
    "agent_type string, event_timestamp timestamp_ntz, job_event_name string, error string, "
    "ingested_at timestamp_ntz, source_file string"
)

RAW_AGENT_LOC = columns(
    "raw_loc_id bigint, job_id string, agent_id string, agent_type string, metered_amount bigint, "
    "event_timestamp timestamp_ntz, ingested_at timestamp_ntz, source_file string"
)

AGENT_EVENTS_CLEAN = columns(
    "account_id string, job_id string, agent_id string, job_status string, agent_type string, "
    "event_timestamp timestamp_ntz, event_date date, job_event_name string, error_message string, "
    "date_key int, is_job_start boolean, is_job_complete boolean, is_error boolean"
)

AGENT_LOC = columns(
    "job_id string, agent_id string, agent_type string, metered_amount bigint, event_date date, date_key int"
)

EVENT_DROPS = columns(
    "source_file string, line_no bigint, account_id string, job_id string, agent_id string, "
    "job_status string, agent_type string, event_timestamp string, job_event_name string, error string"
)

LOC_DROPS = columns(
    "source_file string, line_no bigint, job_id string, agent_id string, agent_type string, "
    "metered_amount string, event_timestamp string"
)

DIM_CALENDAR = columns(
    "date_key int, full_date date, year int, month int, day int, day_name string, weekday int, "
    "is_weekend boolean, week_id int, week_start_date date, week_end_date date, "
    "last_1_week_id int, last_1_week_start_date date, last_1_week_end_date date, "
    "last_4_weeks_start_week_id int, last_4_weeks_start_date date, last_4_weeks_end_date date, "
    "last_month_start_date date, last_month_end_date date, "
    "last_year_week_id int, last_year_start_date date, last_year_end_date date"
)

WBR_REPORT = columns(
    "week_id int, week_start date, metric_type string, t1w decimal(38,1), t1w_pct decimal(38,1), "
    "t4w decimal(38,1), t4w_pct decimal(38,1), ytd decimal(38,1), ytd_pct decimal(38,1)"
)

RESTATEMENT = columns(
    "as_of date, week_id int, week_start date, metric_type string, t1w decimal(38,1), t1w_pct decimal(38,1), "
    "t4w decimal(38,1), t4w_pct decimal(38,1), ytd decimal(38,1), ytd_pct decimal(38,1)"
)

ERROR_TRIAGE = columns("sample_id bigint, message string, failure_class string")

QUARANTINE = columns("feed string, source_file string, line_no bigint, reason string")

TABLES = {
    "raw_agent_events": RAW_AGENT_EVENTS,
    "raw_agent_loc": RAW_AGENT_LOC,
    "agent_events_clean": AGENT_EVENTS_CLEAN,
    "agent_loc": AGENT_LOC,
    "event_drops": EVENT_DROPS,
    "loc_drops": LOC_DROPS,
    "dim_calendar": DIM_CALENDAR,
    "error_triage": ERROR_TRIAGE,
}

EVENT_KEY = ("event_timestamp", "job_id", "agent_id", "job_event_name")
LOC_KEY = ("job_id", "agent_type")

# Declared column limits of the landing tables (characters).
RAW_EVENT_MAX_LENGTH = {
    "account_id": 20,
    "job_id": 50,
    "agent_id": 50,
    "job_status": 50,
    "agent_type": 50,
    "job_event_name": 100,
    "source_file": 255,
}
RAW_LOC_MAX_LENGTH = {"job_id": 50, "agent_id": 50, "agent_type": 50, "source_file": 255}
