-- Each response once, with its body as JSON if it is one whole object.
SELECT *, CASE WHEN json_type(TRY_CAST(body AS JSON)) = 'OBJECT' THEN TRY_CAST(body AS JSON) END AS doc
FROM (SELECT DISTINCT * FROM responses)
