-- Each master-data response with its records and what it means for its run.
-- uses: readable_responses
WITH endpoints (endpoint, resource, listing_path, code_field) AS (
    VALUES ('countries', 'CountryResource', 'Countries.Country', 'CountryCode'),
           ('cities', 'CityResource', 'Cities.City', 'CityCode'),
           ('airports', 'AirportResource', 'Airports.Airport', 'AirportCode'),
           ('airlines', 'AirlineResource', 'Airlines.Airline', 'AirlineID'),
           ('aircraft', 'AircraftResource', 'AircraftSummaries.AircraftSummary', 'AircraftCode')
), opened AS (
    SELECT response_id, run_id, endpoint, seq, url, status, fetched_at, code_field,
           json_extract(doc, '$.' || resource || '.' || listing_path) AS listing,
           json_extract(doc, '$.' || resource || '.Meta.Link') AS links
    FROM readable_responses JOIN endpoints USING (endpoint)
), judged AS (
    SELECT *,
           CASE WHEN json_type(listing) = 'ARRAY' THEN json_extract(listing, '$[*]')
                WHEN json_type(listing) <> 'OBJECT' THEN []
                WHEN list_has_all(['OBJECT'], json_type(listing, '$.*')) THEN json_extract(listing, '$.*')
                WHEN listing IS NOT NULL THEN [listing] END AS records,
           nullif(list_filter(json_extract(links, '$[*]'), lambda link: (link ->> '$."@Rel"') = 'next')[1]
                  ->> '$."@Href"', '') AS next_link,
           CASE WHEN status = 429 AND row_number() OVER (PARTITION BY run_id, endpoint, url, status
                                                         ORDER BY seq, response_id) <= 3 THEN 'retry'
                WHEN status = 404 THEN 'skipped'
                WHEN status = 200 AND len(records) > 0 THEN if(next_link IS NULL, 'last', 'page')
                WHEN status = 200 THEN 'empty'
                ELSE 'failed' END AS own_outcome
    FROM opened
)
SELECT *,
       CASE WHEN bool_or(own_outcome IN ('last', 'empty', 'failed'))
                 OVER (PARTITION BY run_id, endpoint ORDER BY seq, response_id
                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) THEN 'ignored'
            ELSE own_outcome END AS outcome,
       outcome IN ('page', 'last') AS accepted
FROM judged
