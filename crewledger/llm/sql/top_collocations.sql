WITH pieces AS MATERIALIZED (
    SELECT lang,
           regexp_extract_all(unnest(regexp_split_to_array(text, '[.,;:!?\x0A-\x0D]')), '[^\x20\x09]+') AS words
    FROM (${lowered_documents})
), frequent AS MATERIALIZED (
    SELECT lang, words, array_to_string(words, ' ') AS phrase, count(*) AS f
    FROM (
        SELECT lang, unnest([words[i : i + more] FOR i IN generate_series(1, len(words) - more)]) AS words
        FROM pieces, range(5) sizes(more)
    )
    GROUP BY lang, words HAVING f >= 100
), survivors AS (
    SELECT *, unnest(range(1, len(words))) AS cut FROM frequent p
    WHERE NOT EXISTS (
        FROM frequent longer
        WHERE longer.lang = p.lang AND len(longer.words) > len(p.words) AND longer.f >= p.f
          AND contains(' ' || longer.phrase || ' ', ' ' || p.phrase || ' ')
    )
), scored AS (
    SELECT p.lang, p.phrase, p.f AS a, head.f AS l, rest.f AS r, n,
           (1000::HUGEINT * a * n // (l::HUGEINT * r))::BIGINT AS score
    FROM survivors p
    JOIN (SELECT lang, sum(len(words))::BIGINT AS n FROM pieces GROUP BY lang) USING (lang)
    JOIN frequent head ON head.lang = p.lang AND head.words = p.words[1 : cut]
    JOIN frequent rest ON rest.lang = p.lang AND rest.words = p.words[cut + 1 :]
    QUALIFY row_number() OVER (PARTITION BY p.lang, p.phrase ORDER BY score, cut) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
       phrase, a, l, r, n, score
FROM scored
QUALIFY rank <= 2000
