"""Batch SQL equivalents of the streaming tables, used to cross-check their final contents."""

from tallyhouse.staging.sql import (
    CURRENT_RECORDS,
    TIMECARD_HOURS,
    WEB_SESSIONS_WITH_END,
)

CRM_STATE = f"""
SELECT entity, _source_id, payload, _modified_at, _loaded_at
FROM ({CURRENT_RECORDS}) WHERE source_name = 'crm'
"""

DAILY_HOURS = f"SELECT * EXCLUDE (is_time_on_clock) FROM ({TIMECARD_HOURS})"

SESSION_TOTALS = f"""
SELECT user_pseudo_id, session_id, session_date, started_at, ended_at, page_views, event_count,
    is_engaged, is_ad_click
FROM ({WEB_SESSIONS_WITH_END})
"""
