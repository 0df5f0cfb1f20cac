SELECT doc_id, airport, "timestamp", valid_until
FROM weather_docs
WHERE "timestamp" IS NULL OR "timestamp" + INTERVAL 5400 SECOND > TIMESTAMPTZ '2025-05-20 00:00:00+00'
