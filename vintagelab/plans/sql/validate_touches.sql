-- Per event: copies, missing fields and first ingestion.
SELECT event_id, CAST(count(*) AS BIGINT) AS copies, bool_or(touched_at IS NULL) AS null_time,
       bool_or(channel IS NULL) AS null_channel, min(ingested_at) AS first_ingested_at
FROM acquisition_touches GROUP BY event_id
