"""SQL queries for cross-checking the tables written by the feed loads."""

from tallyhouse.functions.sql import count, to_utc

EVENTS_PER_DATE = f"""
SELECT event_date, count(*) AS events, count(DISTINCT shard_suffix) AS shards,
    {count("shard_suffix > strftime(event_date, '%Y%m%d')")} AS late_events,
    make_timestamp(max(event_timestamp)) AS last_event_at
FROM web_events WHERE regexp_full_match(shard_suffix, '[0-9]{{8}}') GROUP BY event_date
"""

TRANSFERS_PER_ACCOUNT = " UNION ALL ".join(f"""
    SELECT '{report}' AS report, customer_id, count(*) AS row_count,
        count(DISTINCT campaign_id) AS campaigns,
        count(DISTINCT {to_utc("partition_time")}::DATE) AS transfer_days,
        {to_utc("max(partition_time)")} AS last_transfer
    FROM ad_{report} GROUP BY customer_id
    """ for report in ("stats", "campaigns"))
