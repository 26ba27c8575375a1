"""DuckDB reference SQL for two of the queries. The tests compare each query's output with its reference result."""

NEAREST_EMBEDDINGS = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS steps FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scores AS (
    SELECT asked.vec_id AS query_id, other.vec_id, list_inner_product(asked.steps, other.steps)::BIGINT AS score
    FROM vectors asked JOIN vectors other ON asked.vec_id <> other.vec_id
    WHERE asked.vec_id % 50 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scores QUALIFY rank <= 5
"""

QUALITY_VERDICTS = r"""
WITH parts AS (
    SELECT doc_id, source AS host, coalesce(text, '') AS whole,
           regexp_extract_all(whole, '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(whole, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), numbered AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM parts
), windows AS (
    SELECT doc_id, place, list(word) OVER eight AS words FROM numbered
    WINDOW eight AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING)
), repeated AS (
    SELECT doc_id, place FROM windows WHERE len(words) = 8 QUALIFY count(*) OVER (PARTITION BY doc_id, words) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT place + step) AS n FROM repeated, range(8) steps(step) GROUP BY doc_id
), checked AS (
    SELECT doc_id, host, len(words) AS n_words, length(coalesce(array_to_string(words, ''), '')) AS word_chars,
           len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(n, 0) AS n_repeat_words,
           n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed,
           base_failed OR 100 * n_symbols > 5 * word_chars OR 100 * n_dup_lines > 50 * len(lines) AS failed
    FROM parts LEFT JOIN covered USING (doc_id)
), hosts AS (
    SELECT host, count(*) AS n, count(*) FILTER (failed) AS k FROM checked WHERE host IS NOT NULL GROUP BY host
), prior AS (
    SELECT sum(k) / sum(n) AS mean,
           sum(k * k / n) - mean * sum(k) - mean * (1 - mean) * (count(*) - 1) AS excess,
           mean * (1 - mean) * (sum(n) - sum(n * n) / sum(n) - (count(*) - 1)) AS possible,
           least(greatest(if(excess > 0, possible / excess - 1, 1e6), 2), 1e6) AS strength
    FROM hosts
), verdicts AS (
    SELECT host, (k + mean * strength) / (n + strength) AS host_failure_rate, host_failure_rate > 0.5 AS host_rejected
    FROM hosts, prior
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
       NOT failed AND host_rejected IS NOT TRUE AS kept, failed, host, host_failure_rate, host_rejected
FROM checked LEFT JOIN verdicts USING (host)
"""
