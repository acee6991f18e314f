WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang, regexp_extract_all(unnest(regexp_split_to_array(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[.,;:!?\x0A-\x0D]'
    )), '[^\x20\x09]+') AS words
    FROM documents
),
occurrences AS (
    SELECT lang, unnest(flatten([
        [array_to_string(words[i:i + size - 1], ' ') FOR i IN range(1, len(words) - size + 2)] FOR size IN [1, 2, 3, 4]
    ])) AS phrase
    FROM pieces
),
counts AS (SELECT lang, phrase, count(*) AS f FROM occurrences GROUP BY ALL),
candidates AS (SELECT *, string_split(phrase, ' ') AS words FROM counts WHERE f >= 30 AND contains(phrase, ' ')),
scored AS (
    SELECT c.lang, c.phrase, c.f AS a, head.f AS l, tail.f AS r, (2000000::HUGEINT * a // (l + r))::BIGINT AS score
    FROM (SELECT *, unnest(range(1, len(words))) AS k FROM candidates) c
    JOIN counts head ON head.lang = c.lang AND head.phrase = array_to_string(words[:k], ' ')
    JOIN counts tail ON tail.lang = c.lang AND tail.phrase = array_to_string(words[k + 1:], ' ')
    QUALIFY row_number() OVER (PARTITION BY c.lang, c.phrase ORDER BY score, k) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank, phrase, a, l, r,
    (SELECT sum(len(words)) FROM pieces WHERE lang = scored.lang)::BIGINT AS n, score
FROM scored
WHERE NOT EXISTS (
    FROM candidates longer
    WHERE longer.lang = scored.lang AND longer.phrase <> scored.phrase AND 100 * longer.f >= 80 * a
        AND contains(' ' || longer.phrase || ' ', ' ' || scored.phrase || ' ')
)
QUALIFY rank <= 2000
