-- uses: build_delay_features
WITH dated AS (
    SELECT b.* EXCLUDE (id, conditions),
           CASE WHEN departure_schedule_date >= DATE '2025-05-01'
                THEN date_trunc('week', departure_schedule_date)::DATE END AS own_week
    FROM build_delay_features b JOIN flights USING (id)
    WHERE departure_schedule_date IS NOT NULL
), cells AS (
    SELECT own_week, feature, nullif(number, 'NaN') + 0 AS number
    FROM (SELECT own_week, COLUMNS('^dep_|^prev_|temperature|wind_speed|visibility')::DOUBLE FROM dated)
         UNPIVOT INCLUDE NULLS (number FOR feature IN (COLUMNS(* EXCLUDE own_week)))
    UNION ALL BY NAME
    SELECT own_week, feature, text
    FROM (SELECT own_week, COLUMNS('^origin|destination|airline_name|aircraft_model|is_late')::VARCHAR FROM dated)
         UNPIVOT INCLUDE NULLS (text FOR feature IN (COLUMNS(* EXCLUDE own_week)))
), counts AS (
    SELECT week_start, feature, number, text, count(own_week) AS own, count(*) - count(own_week) AS base
    FROM cells JOIN (SELECT DISTINCT own_week AS week_start FROM dated) ON coalesce(own_week, week_start) = week_start
    GROUP BY ALL
), gaps AS (
    SELECT week_start, feature, number,
           own / nullif(sum(own) OVER side, 0) - base / nullif(sum(base) OVER side, 0) AS gap,
           sum(own) OVER (side ORDER BY number) / nullif(sum(own) OVER side, 0)
               - sum(base) OVER (side ORDER BY number) / nullif(sum(base) OVER side, 0) AS cumulative_gap
    FROM counts
    WHERE number IS NOT NULL OR text IS NOT NULL
    WINDOW side AS (PARTITION BY week_start, feature)
)
SELECT *
FROM (SELECT week_start, feature, sum(own)::BIGINT AS flights,
             sum(if(number IS NULL AND text IS NULL, own, 0)) / sum(own) AS null_share,
             sum(if(number IS NULL AND text IS NULL, base, 0)) / nullif(sum(base), 0) AS baseline_null_share
      FROM counts GROUP BY ALL)
LEFT JOIN (SELECT week_start, feature, if(count(number) > 0, max(abs(cumulative_gap)), sum(abs(gap)) / 2) AS distance
           FROM gaps GROUP BY ALL) USING (week_start, feature)
