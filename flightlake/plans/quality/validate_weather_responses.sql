-- uses: readable_responses
WITH answered AS (SELECT * FROM readable_responses WHERE endpoint = 'weather' AND status = 200)
SELECT response_id, 'body' AS field, 'unreadable' AS rule FROM answered WHERE doc IS NULL
UNION ALL
SELECT response_id, field, CASE WHEN kind IN ('ABSENT', 'NULL') THEN 'missing' ELSE 'wrong_type' END
FROM (SELECT *, coalesce(json_type(doc, '$.' || field), 'ABSENT') AS kind
      FROM (SELECT *, unnest(['main.temp', 'wind.speed', 'visibility', 'weather']) AS field
            FROM answered WHERE doc IS NOT NULL))
WHERE NOT CASE field
    WHEN 'visibility' THEN
        kind = 'ABSENT' OR kind IN ('BIGINT', 'UBIGINT') AND TRY_CAST(doc ->> '$.visibility' AS INT) IS NOT NULL
    WHEN 'weather' THEN
        kind = 'ARRAY' AND json_array_length(doc, '$.weather')
                           = len(list_filter(json_type(doc, '$.weather[*].main'), lambda t: t = 'VARCHAR'))
    ELSE kind IN ('BIGINT', 'UBIGINT', 'DOUBLE')
END
