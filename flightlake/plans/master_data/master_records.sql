-- The records on the accepted pages. "arrival" numbers them in order; "texts" holds their text fields.
-- uses: master_pages
WITH listed AS (
    SELECT response_id, (generate_subscripts(records, 1) - 1)::INT AS pos, run_id, endpoint, seq, fetched_at,
           code_field, unnest(records) AS record
    FROM master_pages
    WHERE accepted
), named AS (
    SELECT *,
           CASE WHEN json_type(record, '$.Names.Name') = 'OBJECT' THEN record -> '$.Names.Name'
                WHEN endpoint NOT IN ('airlines', 'aircraft') THEN
                    list_filter(json_extract(record, '$.Names.Name[*]'),
                                lambda entry: lower(entry ->> '$."@LanguageCode"') = 'en')[1]
           END -> '$."$"' AS name_value,
           map_from_entries([(key, record ->> key) FOR key IN json_keys(record)
                             IF json_type(record -> key) IN ('VARCHAR', 'BIGINT', 'UBIGINT')]) AS texts
    FROM listed
)
SELECT response_id, pos, run_id, endpoint, seq, texts[code_field] AS code,
       CASE WHEN json_type(name_value) IN ('VARCHAR', 'BIGINT', 'UBIGINT') THEN name_value ->> '$' END AS name,
       record, texts, fetched_at, row_number() OVER (ORDER BY run_id, seq, response_id, pos) AS arrival
FROM named
