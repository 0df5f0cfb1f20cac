-- uses: word_occurrences
WITH RECURSIVE words AS (
    SELECT word, count(*) AS n FROM word_occurrences WHERE length(word) >= 5 GROUP BY word HAVING n >= 3),
deletions AS (
    SELECT word, place, word[:place - 1] || word[place + 1:] AS rest
    FROM (SELECT word, unnest(range(1, length(word) + 1)) AS place FROM words)),
near AS (
    SELECT a.word, b.word AS other FROM deletions a JOIN deletions b USING (place, rest) WHERE a.word <> b.word
    UNION SELECT word, rest FROM deletions
    UNION SELECT rest, word FROM deletions),
nearest AS (
    SELECT near.word, count(*) AS n_near, first(other ORDER BY n DESC, other) AS best, max(n) AS best_n
    FROM near JOIN words ON words.word = other
    GROUP BY near.word),
forms AS (
    SELECT word, n, coalesce(n_near, 0) AS n_near,
           CASE WHEN best_n >= 2 * n THEN best END AS form, CASE WHEN best_n >= 2 * n THEN best_n END AS form_n
    FROM words LEFT JOIN nearest USING (word)),
chains AS (
    SELECT word, word AS root, form AS onward FROM forms
    UNION ALL SELECT chains.word, onward, form FROM chains JOIN forms ON forms.word = onward)
SELECT word, form, root, n, n_near, form_n FROM forms JOIN chains USING (word) WHERE onward IS NULL
