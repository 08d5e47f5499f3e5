"""Column functions that standardise the free-text fields of agent telemetry.

Every function takes and returns a ``Column`` and compiles to built-in Spark
expressions, so it stays inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Status spellings folded onto one standard word (after lower-casing and trimming).
STATUS_MAPPING = {
    "create": "created",
    "creating": "created",
    "start": "started",
    "starting": "started",
    "stopping": "stopped",
}

# The one agent-type typo that is corrected.
AGENT_TYPE_MAPPING = {"transfomration": "transformation"}

# Lower-cased event names that mark a job start and a job completion.
START_NAMES = ("job_started", "job start", "started")
COMPLETE_NAMES = ("job_finished", "job complete", "completed")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize(c: Column | str) -> Column:
    """Lower-case and strip leading/trailing spaces (tabs and other white space stay)."""
    return F.lower(F.trim(_col(c)))


def map_values(c: Column | str, mapping: Mapping[str, str]) -> Column:
    """Simple CASE: replace values found in ``mapping``; pass everything else through."""
    c = _col(c)
    out = None
    for src, dst in mapping.items():
        out = F.when(c == src, F.lit(dst)) if out is None else out.when(c == src, F.lit(dst))
    return c if out is None else out.otherwise(c)


def clean_status(c: Column | str) -> Column:
    """Standard job status: normalised, then create/creating -> created and so on."""
    return map_values(normalize(c), STATUS_MAPPING)


def clean_agent_type(c: Column | str) -> Column:
    """Standard agent type: normalised with the ``transfomration`` typo fixed."""
    return map_values(normalize(c), AGENT_TYPE_MAPPING)


def flag_in(c: Column | str, values: Iterable[str], trim: bool = False) -> Column:
    """TRUE when the lower-cased value is one of ``values``; NULL for a NULL input.

    By default the value is lower-cased but not trimmed, so ``' started '`` is not a
    start; ``trim=True`` tests the normalised value instead.
    """
    c = _col(c)
    probe = normalize(c) if trim else F.lower(c)
    return probe.isin(list(values))


def is_job_start(name: Column | str, trim: bool = False) -> Column:
    return flag_in(name, START_NAMES, trim)


def is_job_complete(name: Column | str, trim: bool = False) -> Column:
    return flag_in(name, COMPLETE_NAMES, trim)


def error_flag(c: Column | str, null_as_false: bool = False) -> Column:
    """Error flag: TRUE for any non-NULL error text, even an empty one.

    The standard flag is NULL (never FALSE) when there is no error, because it is
    ``error IS NOT NULL OR lower(error) LIKE '%timeout%'`` under three-valued logic.
    ``null_as_false=True`` gives FALSE instead.
    """
    c = _col(c)
    if null_as_false:
        return c.isNotNull()
    return c.isNotNull() | F.lower(c).like("%timeout%")


def is_blank(c: Column | str) -> Column:
    """TRUE for an empty or all-space string."""
    return F.trim(_col(c)) == F.lit("")


def contains_timeout(c: Column | str) -> Column:
    """TRUE when the fully lower-cased text contains ``timeout``."""
    return F.lower(_col(c)).contains("timeout")
