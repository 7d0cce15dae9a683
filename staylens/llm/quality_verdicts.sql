WITH split AS (
    SELECT
        row_number() OVER () AS row_id, doc_id, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        [lower(trim(word, '.,;:!?()"''')) FOR word IN words] AS terms,
        [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')]
            AS lines
    FROM documents
), examples AS (
    -- All labels, which holds as long as they do not outnumber the bound on the training sample.
    SELECT terms, bool_or(toxic::BOOLEAN) AS toxic
    FROM split JOIN labels USING (doc_id)
    WHERE toxic IS NOT NULL
    GROUP BY body, terms
), learned AS (
    SELECT term
    FROM (SELECT toxic, unnest(list_distinct(terms)) AS term FROM examples)
    WHERE regexp_full_match(term, '[\pL\pM]+')
    GROUP BY term
    HAVING count_if(toxic) >= 3
        AND count_if(toxic) * (SELECT count_if(NOT toxic) FROM examples)
            >= 20 * (count_if(NOT toxic) + 1) * (SELECT count_if(toxic) FROM examples)
), learned_hits AS (
    SELECT row_id, count(*) AS hits, count(DISTINCT term) AS different_hits
    FROM (SELECT row_id, unnest(terms) AS term FROM split) JOIN learned USING (term)
    GROUP BY row_id
), repeated_windows AS (
    SELECT row_id, place
    FROM (
        SELECT
            row_id, unnest(range(1, len(words) - 1)) AS place,
            unnest([words[i : i + 2] FOR i IN range(1, len(words) - 1)]) AS phrase
        FROM split
    )
    QUALIFY count(*) OVER (PARTITION BY row_id, phrase) > 1
), covered AS (
    SELECT row_id, count(DISTINCT place + step) AS n
    FROM repeated_windows, range(3) AS steps(step)
    GROUP BY row_id
), measured AS (
    SELECT
        doc_id,
        len(words) AS n_words,
        length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
        len(lines) AS n_lines,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        coalesce(n, 0) AS n_repeat_words,
        length(regexp_replace(body, '[^\pL\pM]', '', 'g')) AS n_letters,
        len(regexp_extract_all(body, '\p{Lu}')) AS n_capitals,
        coalesce(hits, 0) AS n_learned_words,
        coalesce(different_hits, 0) AS n_learned_terms,
        len([term FOR term IN terms IF term IN (
            'asshole', 'bastard', 'bitch', 'clown', 'cretin', 'disgusting', 'dumbass', 'idiot',
            'idiots', 'imbecile', 'jerk', 'loser', 'losers', 'moron', 'morons', 'pathetic', 'scum',
            'scumbag', 'stupid', 'trash', 'worthless'
        )]) AS n_insults
    FROM split LEFT JOIN covered USING (row_id) LEFT JOIN learned_hits USING (row_id)
), ledger AS (
    SELECT
        *,
        1 * (n_words < 50)::BIGINT
        + 2 * (100 * n_repeat_words > 50 * n_words)::BIGINT
        + 4 * (100 * n_symbols > 10 * n_words)::BIGINT
        + 8 * (100 * n_dup_lines > 50 * n_lines)::BIGINT
        + 16 * (word_chars NOT BETWEEN 2 * n_words AND 15 * n_words)::BIGINT
        + 32 * (100 * n_letters < 50 * word_chars)::BIGINT
        + 64 * (100 * n_capitals > 50 * n_letters)::BIGINT
        + 128 * (1000 * n_insults > 5 * n_words)::BIGINT
        + 256 * (n_learned_terms >= 2 AND 1000 * n_learned_words > 15 * n_words)::BIGINT AS failed
    FROM measured
)
SELECT
    doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    failed & 3 <> 0 AS base_failed, failed = 0 AS kept, failed
FROM ledger
