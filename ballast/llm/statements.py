"""Reference DuckDB SQL for the corpus queries, covering the parts of their output that SQL can express."""

_LOWERED = "translate({}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_TEXT = _LOWERED.format("coalesce(text, '')")
_WORDS = rf"regexp_extract_all({_TEXT}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"

BENCHMARK_CONTAMINATION = f"""
WITH texts AS (SELECT doc_id, {_WORDS} AS words FROM documents),
items AS (SELECT item_id, {_WORDS} AS words, least(len(words), 10) AS width FROM benchmark),
sought AS (
    SELECT item_id, width, unnest([words[i : i + width - 1] FOR i IN range(1, len(words) - width + 2)]) AS passage
    FROM items WHERE width > 0
),
offered AS (
    SELECT doc_id, unnest(range(1, len(words) - width + 2)) AS start,
        unnest([words[i : i + width - 1] FOR i IN range(1, len(words) - width + 2)]) AS passage
    FROM (SELECT *, unnest((SELECT list(DISTINCT width) FROM sought)) AS width FROM texts)
),
hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, list_sort(list_distinct(list(item_id::VARCHAR))) AS item_ids
    FROM (SELECT doc_id, item_id, unnest(range(start, start + width)) AS word FROM offered JOIN sought USING (passage))
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(item_ids), 0) AS n_items,
    sha256(coalesce(array_to_string(item_ids, ','), '')) AS items_sha256, hits.n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (doc_id)
"""

# All language-model score columns except those from the context tree. DuckDB has no CRC-32, so it is computed inline.
WORD_BASELINE_SCORES = rf"""
WITH texts AS (
    SELECT doc_id, list_append(regexp_extract_all({_TEXT}, '[^\x20\x09-\x0D]+'), ' end') AS tokens,
        flatten([[(ascii(digit) >> place) & 1 FOR place IN range(8)] FOR digit IN split(doc_id::VARCHAR, '')]) AS bits,
        xor(
            list_reduce(bits, lambda crc, b: xor(crc >> 1, (xor(crc, b) & 1) * 3988292384), 4294967295::BIGINT),
            4294967295
        ) % 7 = 2 AS held_out
    FROM documents
),
tokens AS (SELECT doc_id, held_out, unnest(tokens) AS token FROM texts),
counts AS (SELECT token, count(*) AS seen FROM tokens WHERE NOT held_out GROUP BY token)
SELECT doc_id, held_out, count(*) AS n_tokens, count(seen) AS n_known,
    (SELECT coalesce(sum(seen), 0)::BIGINT FROM counts) AS train_tokens,
    sum(log10((coalesce(seen, 0) + 1) / (SELECT coalesce(sum(seen), 0) + count(*) + 1 FROM counts))) AS base_score
FROM tokens LEFT JOIN counts USING (token)
GROUP BY doc_id, held_out
"""

# Rule-based URL verdicts. The verdict is null for URLs that the model would classify.
URL_RULE_MATCHES = f"""
WITH rules(domain, prefix, verdict) AS (
    VALUES ('com', '/', 'allow'), ('example.com', '/en/', 'block'), ('www.example.com', '/en/', 'allow'),
        ('net', '/es/', 'block'), ('net', '/fr/', 'block')
),
parts AS (
    SELECT page_id, {_LOWERED.format("regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1)")} AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, host, path, domain || prefix AS rule, verdict
FROM parts LEFT JOIN rules ON (host = domain OR ends_with(host, '.' || domain)) AND starts_with(path, prefix)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
"""
