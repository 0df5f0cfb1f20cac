SELECT airport,
       max(valid_until) OVER (PARTITION BY airport ORDER BY "timestamp", doc_id
                              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS gap_start,
       "timestamp" AS gap_end, (epoch_us(gap_end) - epoch_us(gap_start)) / 60e6 AS gap_minutes
FROM weather_docs
WHERE airport IS NOT NULL AND valid_until > "timestamp"
QUALIFY gap_start < gap_end
