WITH split AS (
    SELECT doc_id, lang, source, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        list_filter(string_split(body, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), windows AS (
    SELECT doc_id, place, list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING) AS words
    FROM placed
), twice AS (
    SELECT doc_id, place FROM windows WHERE len(words) = 8 QUALIFY count(*) OVER (PARTITION BY doc_id, words) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT place) AS n FROM (SELECT doc_id, unnest(range(place, place + 8)) AS place FROM twice) GROUP BY doc_id
), measured AS (
    SELECT doc_id, lang, source, len(words) AS n_words,
        length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
        len(lines) AS n_lines, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        coalesce(n, 0) AS n_repeat_words, len(list_distinct(words)) AS n_distinct_words,
        n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
    FROM split LEFT JOIN covered USING (doc_id)
), ratios AS (
    SELECT doc_id, lang, source, unnest([
        {'number': 1, 'rule': 'word_length', 'ratio': word_chars / n_words, 'min_spread': 0.6, 'too_low': true, 'too_high': true},
        (2, 'symbols', n_symbols / n_words, 0.03, false, true),
        (3, 'duplicate_lines', n_dup_lines / n_lines, 0.125, false, true),
        (4, 'word_variety', ln(n_distinct_words) / ln(n_words), 0.06, true, false)
    ], recursive := true)
    FROM measured WHERE NOT base_failed
), rounded AS (
    SELECT *, 1.005::DOUBLE / 0.995 AS growth, 2 * pow(growth, ceil(ln(greatest(ratio, 1e-9)) / ln(growth))) / (growth + 1) AS sketched
    FROM ratios
), fenced AS (
    SELECT *,
        CASE WHEN count(*) OVER own >= 50 THEN quantile_disc(sketched, [0.25, 0.75]) OVER own
            ELSE quantile_disc(sketched, [0.25, 0.75]) OVER (PARTITION BY lang, rule) END AS quartiles,
        3 * greatest(quartiles[2] - quartiles[1], min_spread) AS margin
    FROM rounded WINDOW own AS (PARTITION BY lang, source, rule)
), broken AS (
    SELECT doc_id, string_agg(rule, ',' ORDER BY number) AS rules FROM fenced
    WHERE too_low AND ratio < quartiles[1] - margin OR too_high AND ratio > quartiles[2] + margin
    GROUP BY doc_id
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
    NOT base_failed AND rules IS NULL AS kept, coalesce(rules, '') AS broken_rules
FROM measured LEFT JOIN broken USING (doc_id)
