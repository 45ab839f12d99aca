WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS doc, doc_id, coalesce(text, '') AS text,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), placed AS (
    SELECT doc, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM docs
), windows AS (
    SELECT doc, place, word || ' ' || lead(word) OVER onward || ' ' || lead(word, 2) OVER onward AS three
    FROM placed WINDOW onward AS (PARTITION BY doc ORDER BY place)
), repeats AS (
    SELECT doc, count(DISTINCT place + step) AS n
    FROM (FROM windows WHERE three IS NOT NULL QUALIFY count(*) OVER (PARTITION BY doc, three) > 1), range(3) s(step)
    GROUP BY doc
), lines AS (
    SELECT doc, line, count(*) AS copies, regexp_extract_all(line, '[^\x20\x09-\x0D]+') AS words
    FROM (SELECT doc, unnest(string_split(text, chr(10))) AS line FROM docs)
    GROUP BY doc, line
), judged AS (
    SELECT doc, copies, length(array_to_string(words, '')) AS chars,
           NOT regexp_matches(line, '[.!?:;…。！？؟।]["''”’»)\]]*[\x20\x09-\x0D]*\z')
               OR len(regexp_extract_all(line, '[#*$%&<>{}]+|[!?]{2,}')) > 0.25 * len(words) AS punctuation,
           len(regexp_extract_all(line, '\|| [>»›•·] ')) > 0.15::DOUBLE * len(words) AS navigation,
           len(words) <= 30 AND regexp_matches(lower(line),
               'all rights reserved|click here|cookie policy|enable javascript|licensed under|lorem ipsum|'
               || 'privacy policy|released under|skip to content|spdx-license-identifier|'
               || 'subscribe to our newsletter|terms of service|terms of use|uses cookies') AS boilerplate
    FROM lines WHERE len(words) > 0
), measured AS (
    SELECT any_value(doc_id) AS doc_id,
           any_value(len(words)) AS n_words,
           any_value(coalesce(length(array_to_string(words, '')), 0)) AS word_chars,
           any_value(len(regexp_extract_all(text, '[#*$%&|<>]'))) AS n_symbols,
           any_value(coalesce(repeats.n, 0)) AS n_repeat_words, doc
    FROM docs LEFT JOIN repeats USING (doc) GROUP BY doc
), cleaned AS (
    SELECT doc,
           coalesce(sum(copies), 0)::BIGINT AS n_lines,
           coalesce(sum(copies - 1), 0)::BIGINT AS n_dup_lines,
           coalesce(sum(copies) FILTER (punctuation), 0)::BIGINT AS n_punctuation_lines,
           coalesce(sum(copies) FILTER (navigation), 0)::BIGINT AS n_navigation_lines,
           coalesce(sum(copies) FILTER (boilerplate), 0)::BIGINT AS n_boilerplate_lines,
           coalesce(sum(chars) FILTER (NOT (punctuation OR navigation OR boilerplate)), 0)::BIGINT AS clean_chars
    FROM docs LEFT JOIN judged USING (doc) GROUP BY doc
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
       NOT base_failed AND 100 * (word_chars - clean_chars) <= 40 * word_chars AS kept,
       n_lines, n_punctuation_lines, n_navigation_lines, n_boilerplate_lines, word_chars - clean_chars AS lost_chars
FROM measured JOIN cleaned USING (doc)
