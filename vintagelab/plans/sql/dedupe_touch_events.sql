-- One row per event: its earliest copy.
SELECT event_id, customer_id, acquired_on, touched_at, channel, ingested_at FROM (
  SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY ingested_at) AS copy FROM acquisition_touches)
WHERE copy = 1
