"""Landing runs for the two file feeds: classify, quarantine, number and append.

Each run appends its quarantined lines and then its landed rows to the target
folder. Files present in the raw table or landed there by an earlier run are
skipped whole, and lines already in quarantine aren't added again, so a rerun,
also after a failure, lands nothing twice.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from weekwise.schemas import QUARANTINE, RAW_AGENT_EVENTS, RAW_AGENT_LOC
from weekwise.sources import landing
from weekwise.sources.tables import append, ensure_table, read_path


def _now() -> datetime:
    return datetime.now(timezone.utc).replace(tzinfo=None, microsecond=0)


def _append_new_quarantined(lines: DataFrame, path: str) -> None:
    known = ensure_table(lines.sparkSession, path, QUARANTINE)
    same = [lines[c].eqNullSafe(known[c]) for c in ("feed", "source_file", "line_no")]
    append(lines.join(known, same, "left_anti"), path, QUARANTINE)


def _landed(raw: DataFrame, target: str, schema: StructType) -> DataFrame:
    """The raw table with what earlier runs landed in ``target``, which is created if missing."""
    return raw.select(*schema.fieldNames()).unionByName(ensure_table(raw.sparkSession, target, schema))


def ingest_events(drops: DataFrame, raw: DataFrame, out_dir: str, ingested_at: datetime | None = None) -> DataFrame:
    """Land event drops into ``out_dir/raw_agent_events``; quarantine to ``out_dir/quarantine``."""
    target = f"{out_dir}/raw_agent_events"
    landed = _landed(raw, target, RAW_AGENT_EVENTS)
    classified = landing.classify_event_lines(drops, landed)
    _append_new_quarantined(landing.quarantine(classified, "event_drops"), f"{out_dir}/quarantine")
    append(landing.land_event_lines(classified, landing.next_id(landed, "raw_event_id"), ingested_at or _now()), target, RAW_AGENT_EVENTS)
    return read_path(raw.sparkSession, target, RAW_AGENT_EVENTS)


def ingest_loc(drops: DataFrame, raw: DataFrame, out_dir: str, ingested_at: datetime | None = None) -> DataFrame:
    """Land meter drops into ``out_dir/raw_agent_loc``; quarantine to ``out_dir/quarantine``."""
    target = f"{out_dir}/raw_agent_loc"
    landed = _landed(raw, target, RAW_AGENT_LOC)
    classified = landing.classify_loc_lines(drops, landed)
    _append_new_quarantined(landing.quarantine(classified, "loc_drops"), f"{out_dir}/quarantine")
    append(landing.land_loc_lines(classified, landing.next_id(landed, "raw_loc_id"), ingested_at or _now()), target, RAW_AGENT_LOC)
    return read_path(raw.sparkSession, target, RAW_AGENT_LOC)
