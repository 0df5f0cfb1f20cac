WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words
    FROM (SELECT lang, unnest(regexp_split_to_array(
                     translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                     '[.,;:!?\x0A-\x0D]')) AS piece
          FROM documents)),
counts AS (
    SELECT lang, words[start : start + size - 1] AS words, count(*) AS f
    FROM (SELECT *, generate_subscripts(words, 1) AS start FROM pieces), range(1, 5) sizes(size)
    WHERE start + size - 1 <= len(words)
    GROUP BY ALL),
candidates AS (SELECT * FROM counts WHERE len(words) >= 2 AND f >= 30),
absorbing AS (
    SELECT lang, words[start : start + size - 1] AS words, max(f) AS longer_f
    FROM candidates, range(1, 4) starts(start), range(2, 4) sizes(size)
    WHERE size < len(words) AND start + size - 1 <= len(words)
    GROUP BY ALL),
scored AS (
    SELECT c.lang, c.words, array_to_string(c.words, ' ') AS phrase, c.f AS a, head.f AS l, rest.f AS r,
           (2000000 * c.f::HUGEINT // (head.f + rest.f))::BIGINT AS score
    FROM (SELECT *, unnest(range(1, len(words))) AS k FROM candidates) c
    JOIN counts head ON head.lang = c.lang AND head.words = c.words[:k]
    JOIN counts rest ON rest.lang = c.lang AND rest.words = c.words[k + 1:]
    QUALIFY row_number() OVER (PARTITION BY c.lang, c.words ORDER BY score, k) = 1)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
       phrase, a, l, r, n, score
FROM scored
LEFT JOIN absorbing USING (lang, words)
JOIN (SELECT lang, sum(len(words))::BIGINT AS n FROM pieces GROUP BY lang) USING (lang)
WHERE 100 * coalesce(longer_f, 0) < 80 * a
QUALIFY rank <= 2000
