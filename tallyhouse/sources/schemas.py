"""Explicit schemas for the raw tables. Schema inference is never used."""

SOURCES = ("crm", "billing", "ledger", "projects", "timecards", "vendor")

LANDING_SCHEMA = """
    entity string, _source_id string, payload string,
    _modified_at timestamp, _loaded_at timestamp, _run_id string
"""
# The landing schema with partition columns last, as a file stream orders them after discovery.
PARTITIONED_LANDING_SCHEMA = """
    _source_id string, payload string, _modified_at timestamp, _loaded_at timestamp,
    _run_id string, entity string, load_date date
"""
# Provenance of a landing row: its source API pull or file, and its position within that source.
PROVENANCE_SCHEMA = "_batch string, _position string"

API_PAGES_SCHEMA = """
    source_name string, entity string, run_id string, page_no bigint, request_key string,
    fetched_at timestamp, http_status int, response_body string
"""
INGEST_LOG_SCHEMA = """
    source_name string, entity string, run_id string,
    rows_loaded bigint, ran_at timestamp, watermark timestamp
"""
DROP_FILES_SCHEMA = """
    file_id string, folder string, file_name string, mime_type string, size_bytes bigint,
    md5_checksum string, file_version bigint, modified_at timestamp, file_bytes binary
"""
WEB_EVENTS_SCHEMA = """
    user_pseudo_id string, event_date date, event_timestamp bigint, event_name string,
    device_category string,
    event_params array<struct<key string, value struct<string_value string, int_value bigint>>>,
    collected_traffic_source struct<
        manual_source string, manual_medium string, manual_campaign_name string, gclid string>,
    session_traffic_source_last_click struct<
        cross_channel_campaign struct<
            source string, medium string, campaign_name string, default_channel_group string>,
        google_ads_campaign struct<campaign_name string>>,
    shard_suffix string
"""
AD_STATS_SCHEMA = """
    partition_time timestamp, segments_date date, campaign_id bigint, customer_id bigint,
    segments_device string, segments_ad_network_type string,
    metrics_cost_micros bigint, metrics_clicks bigint, metrics_impressions bigint,
    metrics_interactions bigint, metrics_conversions double, metrics_conversions_value double
"""
AD_CAMPAIGNS_SCHEMA = """
    partition_time timestamp, campaign_id bigint, customer_id bigint,
    campaign_name string, campaign_status string, campaign_advertising_channel_type string,
    campaign_budget_amount_micros bigint, campaign_start_date_time timestamp
"""

RAW_TABLE_SCHEMAS = {
    **{f"raw_{source}": LANDING_SCHEMA for source in SOURCES},
    "api_pages": API_PAGES_SCHEMA,
    "ingest_log": INGEST_LOG_SCHEMA,
    "drop_files": DROP_FILES_SCHEMA,
    "web_events": WEB_EVENTS_SCHEMA,
    "ad_stats": AD_STATS_SCHEMA,
    "ad_campaigns": AD_CAMPAIGNS_SCHEMA,
}
