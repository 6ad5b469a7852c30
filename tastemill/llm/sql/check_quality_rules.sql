-- Each document's figures, the lines that its source repeats, and whether it is kept.
WITH texts AS (
    SELECT doc_id, [source] AS host, coalesce(text, '') AS content,
           regexp_extract_all(content, '[^\x20\x09-\x0D]+') AS words,
           list_filter(string_split(content, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
), triples AS (
    SELECT doc_id, place, word || ' ' || lead(word) OVER own || ' ' || lead(word, 2) OVER own AS triple
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
    WINDOW own AS (PARTITION BY doc_id ORDER BY place)
), repeats AS (
    SELECT doc_id, count(DISTINCT place + step) AS n_repeated
    FROM (FROM triples QUALIFY count(triple) OVER (PARTITION BY doc_id, triple) > 1), range(3) AS steps (step)
    GROUP BY doc_id
), sightings AS (
    SELECT *, regexp_replace(lower(line), '[^\p{L}\p{M}]+', '', 'g') AS letters
    FROM (SELECT doc_id, host, md5(content) AS document, unnest(lines) AS line FROM texts)
), frequent AS (
    SELECT host, letters
    FROM sightings JOIN (SELECT host, count(DISTINCT content) AS in_host FROM texts GROUP BY host) USING (host)
    WHERE letters <> ''
    GROUP BY host, letters, in_host
    HAVING count(DISTINCT document) > greatest(4, in_host / 100)
), removed AS (
    SELECT doc_id, count(*) AS n_lines, sum(length(line)) AS n_chars
    FROM sightings JOIN frequent USING (host, letters)
    GROUP BY doc_id
), judged AS (
    SELECT *, coalesce(2 * n_chars > length(content), false) AS depleted
    FROM texts LEFT JOIN repeats USING (doc_id) LEFT JOIN removed USING (doc_id)
)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(content, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(content, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(n_repeated, 0) AS n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed, NOT (base_failed OR depleted) AS kept,
       coalesce(n_lines, 0) AS n_removed_lines, depleted
FROM judged
