WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang,
        unnest(regexp_split_to_array(
            translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[.,;:!?\x0A-\x0D]'
        )) AS piece
    FROM documents
), places AS (
    SELECT lang, unnest(list_transform(range(1, len(words) + 1), lambda start: words[start:start + 4])) AS words
    FROM (SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words FROM pieces)
), totals AS (
    SELECT lang, count(*) AS n FROM places GROUP BY lang
), counts AS (
    SELECT lang, words[1:n_words] AS words, count(*) AS f
    FROM places, range(1, 6) lengths(n_words)
    WHERE n_words <= len(words)
    GROUP BY 1, 2
), candidates AS (
    SELECT lang, words, array_to_string(words, ' ') AS phrase, f AS a FROM counts WHERE len(words) > 1 AND f >= 100
), weakest_cuts AS (
    SELECT c.lang, phrase, a, head.f AS l, tail.f AS r, n,
        (1000 * a::HUGEINT * n // (head.f::HUGEINT * tail.f))::BIGINT AS score
    FROM (SELECT *, unnest(range(1, len(words))) AS cut FROM candidates) c
    JOIN totals USING (lang)
    JOIN counts head ON head.lang = c.lang AND head.words = c.words[1:cut]
    JOIN counts tail ON tail.lang = c.lang AND tail.words = c.words[cut + 1:]
    WHERE NOT EXISTS (
        FROM candidates longer
        WHERE longer.lang = c.lang AND longer.phrase <> c.phrase AND longer.a >= c.a
            AND contains(' ' || longer.phrase || ' ', ' ' || c.phrase || ' ')
    )
    QUALIFY row_number() OVER (PARTITION BY c.lang, phrase ORDER BY score, cut) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
    phrase, a, l, r, n, score
FROM weakest_cuts
QUALIFY rank <= 2000
