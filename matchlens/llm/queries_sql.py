"""Brute-force DuckDB reference implementations of the corpus queries that can be expressed in SQL."""

# Covers only the licence scan columns that depend solely on the positions of common licence names.
NAMED_LICENCES_SQL = r"""
    WITH texts AS (
        SELECT doc_id, regexp_extract_all(
            translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
        ) AS words
        FROM documents
    ), phrases(label, phrase) AS (
        VALUES ('mit', ['mit', 'license']), ('apache', ['apache', 'license']), ('gpl', ['general', 'public', 'license'])
    ), places AS (
        SELECT doc_id, label,
            unnest([start FOR start IN range(len(words)) IF words[start + 1 : start + len(phrase)] = phrase]) AS start
        FROM texts, phrases
    )
    SELECT doc_id, any_value(len(words)) AS n_words, count(start) AS n_base,
        min(start) AS first_word, max(start) AS last_word,
        coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
    FROM texts LEFT JOIN places USING (doc_id)
    GROUP BY doc_id
"""

NEAR_DUPLICATE_GROUPS_SQL = r"""
    WITH RECURSIVE texts AS (
        SELECT doc_id, regexp_extract_all(
            translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x20\x09-\x0D]+'
        ) AS words
        FROM documents
    ), sets AS (
        SELECT doc_id, list_distinct([
            array_to_string(words[start + 1 : start + 5], ' ')
            FOR start IN range(greatest(len(words) - 4, least(len(words), 1)))
        ]) AS shingles
        FROM texts
    ), postings AS (
        SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
    ), links AS MATERIALIZED (
        SELECT one.doc_id AS origin, other.doc_id AS target
        FROM postings one JOIN postings other USING (shingle)
        GROUP BY one.doc_id, other.doc_id, one.size, other.size
        HAVING 100 * count(*) >= 85 * (one.size + other.size - count(*))
    ), reach(doc_id, reached) AS (
        SELECT doc_id, doc_id FROM sets
        UNION
        SELECT doc_id, target FROM reach JOIN links ON origin = reached
    )
    SELECT doc_id, any_value(len(shingles)) AS n_shingles, min(reached) AS component_id, doc_id = min(reached) AS kept
    FROM sets JOIN reach USING (doc_id)
    GROUP BY doc_id
"""

NEAREST_EMBEDDINGS_SQL = """
    WITH vectors AS (
        SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector
        FROM embeddings
        WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
    ), scores AS (
        SELECT asking.vec_id AS query_id, offered.vec_id,
            list_inner_product(asking.vector, offered.vector)::BIGINT AS score
        FROM vectors asking JOIN vectors offered ON asking.vec_id != offered.vec_id
        WHERE asking.vec_id % 50 = 0
    )
    SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
    FROM scores
    QUALIFY rank <= 5
"""
