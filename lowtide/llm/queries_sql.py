"""DuckDB reference SQL for some of the text queries, run against a ``documents`` view."""

EXACT_DUPLICATES = r"""
WITH normalised AS (
    SELECT doc_id, length(coalesce(text, '')) AS written,
           regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS content
    FROM documents
)
SELECT doc_id,
       first_value(doc_id) OVER (PARTITION BY content ORDER BY written DESC, doc_id) AS keep_id,
       count(*) OVER (PARTITION BY content) AS group_size,
       doc_id = keep_id AS kept,
       sha256(content) AS text_sha256
FROM normalised
"""

# Covers all language score columns except those specific to the hidden Markov model.
UNIGRAM_SCORES = r"""
WITH tokens AS (
    SELECT doc_id, held_out, unnest(list_append(regexp_extract_all(lowered, '[^\x20\x09-\x0D]+'), '')) AS token
    FROM (
        SELECT doc_id,
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS lowered,
               -- CRC-32 of the id's digits, bit by bit; 3988292384 is its reversed polynomial.
               xor(4294967295, list_reduce(
                   flatten([[(ascii(digit) >> bit & 1)::BIGINT FOR bit IN range(8)]
                            FOR digit IN string_split(doc_id::VARCHAR, '')]),
                   lambda crc, bit: xor(crc >> 1, (xor(crc, bit) & 1) * 3988292384),
                   4294967295
               )) % 10 = 0 AS held_out
        FROM documents
    )
),
counts AS (SELECT token, count(*) AS n FROM tokens WHERE NOT held_out GROUP BY token),
totals AS (SELECT coalesce(sum(n), 0)::BIGINT AS train_tokens, count(*) AS distinct_tokens FROM counts)
SELECT doc_id, held_out, count(*) AS n_tokens, count(n) AS n_known, train_tokens,
       sum(log10((coalesce(n, 0) + 0.1e0) / (train_tokens + 0.1e0 * (distinct_tokens + 1)))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals
GROUP BY doc_id, held_out, train_tokens
"""
