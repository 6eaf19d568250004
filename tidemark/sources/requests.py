"""Parse sync requests and determine which ones force a full sync."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lower, when

from tidemark.functions import json_values as J
from tidemark.functions.text import strip

REQUEST_SCHEMA = (
    "run_id bigint, trigger_name string, started_at timestamp_ntz, "
    "force_param string, request_body string"
)

# The names of the three triggers, and the values of the ad-hoc parameter that force a full sync.
SCHEDULED = "timer"
MANUAL = "http"
AD_HOC = "adhoc"
TRUTHY_VALUES = ("1", "true", "yes", "y")


def resolve_requests(requests: DataFrame) -> DataFrame:
    """Return ``run_id``, ``trigger_name``, ``started_at`` and ``force_full`` for each request.

    Scheduled runs never force a full sync. For ad-hoc runs, ``force_param`` takes precedence if
    set. Otherwise the body's ``force_full`` field is used, and any non-empty string is truthy.
    """
    trigger = col("trigger_name")
    force_param = col("force_param")
    forced_by_param = lower(strip(force_param)).isin(*TRUTHY_VALUES)
    forced_by_body = J.is_truthy(col("body")["force_full"])
    force_full = (
        when((trigger == AD_HOC) & force_param.isNotNull(), forced_by_param)
        .when(trigger.isin(MANUAL, AD_HOC), forced_by_body)
        .otherwise(False)
    )
    parsed = J.with_column_evaluated_once(
        requests, "body", J.parse_fields(col("request_body"), ["force_full"])
    )
    return parsed.select(
        "run_id", "trigger_name", "started_at", force_full.alias("force_full")
    )
