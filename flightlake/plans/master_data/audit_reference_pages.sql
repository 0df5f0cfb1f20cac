-- uses: master_pages
SELECT response_id, run_id, endpoint, outcome, accepted,
       TRY_CAST(regexp_extract(url, '[?&]offset=([^&#]*)', 1) AS BIGINT) AS page_offset,
       CASE outcome WHEN 'page' THEN next_link
                    WHEN 'skipped' THEN regexp_replace(url, '([?&]offset)=[^&#]*', '\1=' || (page_offset + 100))
       END AS next_url
FROM master_pages
