"""DuckDB SQL reference implementations of selected corpus queries, used as test oracles."""

BENCHMARK_CONTAMINATION_SQL = r"""
WITH texts AS (
    SELECT true AS is_item, item_id AS id, text FROM benchmark
    UNION ALL
    SELECT false, doc_id, text FROM documents
), worded AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM texts
), items AS (
    SELECT id::VARCHAR AS item, words, least(len(words), 13) AS width
    FROM worded WHERE is_item AND len(words) > 0
), item_windows AS (
    SELECT item, unnest([
        array_to_string(words[i:i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)
    ]) AS passage
    FROM items
), document_windows AS (
    SELECT id, width, unnest(range(1, len(words) - width + 2)) AS start, unnest([
        array_to_string(words[i:i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)
    ]) AS passage
    FROM worded, (SELECT DISTINCT width FROM items) WHERE NOT is_item
), hits AS (
    SELECT id, count(DISTINCT place) AS n_hit, list_sort(list(DISTINCT item)) AS items
    FROM (
        SELECT id, item, unnest(range(start, start + width)) AS place
        FROM document_windows JOIN item_windows USING (passage)
    )
    GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
    coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
    coalesce(20 * hits.n_hit >= len(words), false) AS contaminated
FROM worded LEFT JOIN hits USING (id) WHERE NOT is_item
"""

ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload,
        CASE WHEN strlen(html) >= 100 THEN min(page_id) OVER (PARTITION BY html) END AS original
    FROM pages
)
SELECT page_id, strlen(payload) AS payload_bytes, sha256(payload) AS payload_digest,
    CASE WHEN original < page_id THEN 'revisit' ELSE 'response' END AS record_type,
    nullif(original, page_id) AS refers_to
FROM payloads
"""

NEAR_DUPLICATE_CLUSTERS_SQL = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, min(doc_id) OVER (PARTITION BY text) AS first_copy, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest([
        array_to_string(words[i:i + 4], ' ') FOR i IN range(1, greatest(len(words) - 3, 2))
    ]) AS shingle
    FROM worded WHERE len(words) > 0
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles
), links AS (
    SELECT a.doc_id, b.doc_id AS other
    FROM sized a JOIN sized b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))
), reached AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION
    SELECT reached.doc_id, links.other FROM reached JOIN links ON links.doc_id = reached.other
)
SELECT doc_id, (SELECT count(*) FROM shingles s WHERE s.doc_id = w.doc_id) AS n_shingles,
    (SELECT min(other) FROM reached r WHERE r.doc_id = w.doc_id) AS component_id,
    CASE WHEN len(words) > 0 THEN first_copy ELSE doc_id END AS first_copy_id
FROM worded w
"""

INFILLING_EXAMPLES_SQL = """
WITH drawn AS (
    SELECT doc_id, coalesce(text, '') AS whole, length(whole) AS n, [
        ('0x' || sha256('1:' || doc_id)[i:i + 7])::BIGINT FOR i IN [1, 9, 17, 25]
    ] AS lots
    FROM documents
), cut AS (
    SELECT *, least(lots[1] % (n + 1), lots[2] % (n + 1)) AS first,
        greatest(lots[1] % (n + 1), lots[2] % (n + 1)) AS second,
        '<P>' || whole[1:first] AS prefix, '<S>' || whole[second + 1:] AS suffix,
        '<M>' || whole[first + 1:second] AS middle,
        CASE WHEN n = 0 OR regexp_matches(whole, '<[PSM]>') OR lots[3] % 100 >= 90 THEN 'plain'
            WHEN lots[4] % 100 < 20 THEN 'spm' ELSE 'psm' END AS form
    FROM drawn
)
SELECT doc_id, n, form, CASE WHEN form != 'plain' THEN first END AS prefix_chars,
    CASE WHEN form != 'plain' THEN second - first END AS middle_chars,
    sha256(CASE form WHEN 'psm' THEN prefix || suffix || middle
        WHEN 'spm' THEN suffix || prefix || middle ELSE whole END) AS output_sha256,
    sha256(whole) AS restored_sha256
FROM cut
"""

# Groups spelling variants from a table named occurrences. Words at edit distance 1 are joined on
# the prefix and suffix around the edit.
VARIANTS_FROM_OCCURRENCES_SQL = """
WITH RECURSIVE counts AS (
    SELECT word, count(*) AS n FROM occurrences WHERE length(word) >= 6 GROUP BY word HAVING n >= 5
), gaps AS (
    SELECT word, n, width, word[1:place] || '?' || word[place + width + 1:] AS gap
    FROM counts, unnest([0, 1]) w(width), unnest(range(length(word) - width + 1)) p(place)
), neighbours AS (
    SELECT a.word, count(DISTINCT b.word) AS n_near, max(b.n) AS best_n,
        first(b.word ORDER BY b.n DESC, b.word) AS best
    FROM gaps a JOIN gaps b USING (gap) WHERE a.word != b.word GROUP BY a.word
), forms AS (
    SELECT word, n, coalesce(n_near, 0) AS n_near, CASE WHEN best_n >= 5 * n THEN best END AS form,
        CASE WHEN best_n >= 5 * n THEN best_n END AS form_n
    FROM counts LEFT JOIN neighbours USING (word)
), rooted AS (
    SELECT word, word AS root FROM forms WHERE form IS NULL
    UNION ALL
    SELECT forms.word, root FROM forms JOIN rooted ON rooted.word = forms.form
)
SELECT word, form, root, n, n_near, form_n FROM forms JOIN rooted USING (word)
"""

WORD_OCCURRENCES_SQL = """
SELECT doc_id, unnest(regexp_extract_all(
    translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[a-zÀ-ÿ]+'
)) AS word
FROM documents
"""

SPELLING_VARIANTS_SQL = f"""
WITH occurrences AS ({WORD_OCCURRENCES_SQL}) SELECT * FROM ({VARIANTS_FROM_OCCURRENCES_SQL})
"""
