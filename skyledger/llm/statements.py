"""DuckDB reference SQL for three of the corpus queries, run against views named after the tables."""

ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(ifnull(html, '')) AS payload_bytes, sha256(ifnull(html, '')) AS payload_digest FROM pages
),
referred AS (
    SELECT *, if(payload_bytes >= 100, nullif(min(page_id) OVER (PARTITION BY payload_digest), page_id), NULL) AS first
    FROM payloads
)
SELECT * EXCLUDE (first), if(first IS NULL, 'response', 'revisit') AS record_type, first AS refers_to FROM referred
"""

URL_VERDICTS_SQL = r"""
WITH sites (site_verdict, site_host, site_path) AS (
    VALUES ('allow', 'com', '/'), ('block', 'example.com', '/en/'), ('allow', 'www.example.com', '/en/'),
        ('block', 'net', '/es/'), ('block', 'net', '/fr/')
),
parts AS (
    SELECT
        page_id,
        translate(
            regexp_extract(ifnull(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
        ) AS host,
        regexp_extract(ifnull(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
),
matched AS (
    SELECT
        *, site_host || site_path AS rule,
        [
            word FOR word IN ['casino', 'bets', 'poker', 'adult', 'porn', 'pills', 'spam', 'ads']
            IF regexp_matches(host, '(^|[.-])' || word || '[.-]')
        ][1] AS host_word,
        '*' || nullif(regexp_extract(path, '\.(exe|apk|msi)$'), '') AS file_type
    FROM parts LEFT JOIN sites ON ends_with('.' || host, '.' || site_host) AND starts_with(path, site_path)
    QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
)
SELECT
    page_id, host, path, rule,
    coalesce(site_verdict, if(ifnull(host_word, file_type) IS NULL, 'allow', 'block')) AS verdict,
    if(rule IS NULL, ifnull(host_word, file_type), NULL) AS wildcard_rule
FROM matched
"""

RULE_VERDICTS_SQL = r"""
WITH texts AS (
    SELECT
        doc_id, ifnull(text, '') AS body, regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
),
windows AS (
    SELECT doc_id, place, list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS 7 PRECEDING) AS eight
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
),
repeated AS (FROM windows WHERE len(eight) = 8 QUALIFY count(*) OVER (PARTITION BY doc_id, eight) > 1),
covered AS (
    SELECT doc_id, count(DISTINCT word) AS covered_words
    FROM (SELECT doc_id, unnest(range(place - 7, place + 1)) AS word FROM repeated)
    GROUP BY doc_id
),
measured AS (
    SELECT
        doc_id, len(words) AS n_words, length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
        len(lines) - list_unique(lines)::BIGINT AS n_dup_lines,
        ifnull(covered_words, 0) AS n_repeat_words, len(lines) AS n_lines, list_unique(words)::BIGINT AS n_distinct,
        len(regexp_extract_all(body, '\p{Lu}')) AS n_capitals,
        len(regexp_extract_all(body, '[^\pL\pM\x20\x09-\x0D]')) AS n_non_letters,
        len([line FOR line IN lines IF regexp_matches(line, '[.!?…。！？]["''”»)]?[\x20\x09-\x0D]*$')]) AS n_closed
    FROM texts LEFT JOIN covered USING (doc_id)
),
judged AS (
    SELECT *, [
        n_words < 20, 100 * n_repeat_words > 30 * n_words, 4 * n_symbols > n_words, 2 * n_dup_lines > n_lines,
        2 * n_capitals > word_chars - n_non_letters, 2 * n_non_letters > word_chars,
        word_chars NOT BETWEEN 2 * n_words AND 15 * n_words, n_distinct * n_distinct < n_words,
        n_words < 50, 10 * n_dup_lines > 3 * n_lines, 100 * n_closed < 12 * n_lines
    ] AS fails
    FROM measured
)
SELECT
    doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    list_bool_or(fails[:2]) AS base_failed, NOT list_bool_or(fails[:8]) AS kept,
    list_sum([failed::BIGINT << (place - 1) FOR failed, place IN fails])::BIGINT AS failures, 2 AS policy_version
FROM judged
"""
