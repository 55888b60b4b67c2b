"""DuckDB reference queries for validating the Spark corpus jobs that can be expressed in SQL."""

REPEATED_PASSAGES_SQL = r"""
WITH words AS (
    SELECT doc_id, unnest(listed) AS word, generate_subscripts(listed, 1) AS place
    FROM (SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS listed FROM documents)
), windows AS (
    SELECT *, if(count(*) OVER ahead = 35, string_agg(word, ' ') OVER ahead, NULL) AS passage
    FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)
), starts AS (
    SELECT *, count(passage) OVER (PARTITION BY passage) > 1 AS repeats FROM windows
), judged AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 34 PRECEDING) AS gone
    FROM starts
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (gone) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT gone), '')) AS kept_sha256
FROM documents LEFT JOIN judged USING (doc_id)
GROUP BY doc_id
"""

EMBEDDING_DUPLICATES_SQL = """
WITH RECURSIVE usable AS MATERIALIZED (
    SELECT vec_id, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
        AND len(list_filter(embedding, lambda x: x <> 0)) > 0
), links AS (
    SELECT a.vec_id, b.vec_id AS other FROM usable a JOIN usable b ON a.vec_id <> b.vec_id
    WHERE CASE WHEN len(a.vector) = len(b.vector)
               THEN list_cosine_similarity(a.vector, b.vector) >= 0.95 END
), reach AS (
    SELECT vec_id, vec_id AS reached FROM embeddings
    UNION
    SELECT reach.vec_id, other FROM reach JOIN links ON reached = links.vec_id
)
SELECT vec_id, (SELECT count(*) FROM links WHERE links.vec_id = reach.vec_id) AS n_links,
       min(reached) AS component_id, vec_id = component_id AS kept
FROM reach
GROUP BY vec_id
"""

# Each turn adds 24 characters of markup, plus one escape character per backslash and per `<|`.
CONVERSATION_DIGESTS_SQL = r"""
WITH turns AS (
    SELECT conv_id,
           row_number() OVER (ORDER BY turn NULLS FIRST, role NULLS FIRST, text NULLS FIRST)
               AS place,
           coalesce(role, '') AS speaker, coalesce(text, '') AS said,
           if(speaker = 'assistant', said, '') AS learned
    FROM conversations
)
SELECT conv_id, count(*) AS n_turns,
       sha256(string_agg(speaker || chr(10) || said || chr(10), '' ORDER BY place)) AS turns_sha256,
       sum(length(learned))::BIGINT AS loss_chars,
       sha256(string_agg(learned, '' ORDER BY place)) AS loss_sha256,
       sum(24 + length(speaker || said) + len(regexp_extract_all(said, '\\|<\|')))::BIGINT
           AS formatted_chars,
       false AS rewrites_history
FROM turns
GROUP BY conv_id
"""

LETTER_RUNS_SQL = """
SELECT doc_id, translate(run, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS word
FROM (SELECT doc_id, unnest(regexp_extract_all(text, '[A-Za-zÀ-ÿ]+')) AS run FROM documents)
"""

# Reads the `occurrences` table. Words within one edit match after deleting a character from one
# or both.
SPELLING_GROUPS_SQL = """
WITH RECURSIVE words AS MATERIALIZED (
    SELECT word, count(*) AS n FROM occurrences WHERE length(word) >= 5 GROUP BY word HAVING n >= 3
), shortened AS MATERIALIZED (
    SELECT word, place, left(word, place) || substr(word, place + 2) AS rest
    FROM (SELECT word, unnest(range(length(word))) AS place FROM words)
), near AS (
    SELECT a.word, b.word AS other FROM shortened a JOIN shortened b USING (place, rest)
    WHERE a.word <> b.word
    UNION SELECT word, rest FROM shortened
    UNION SELECT rest, word FROM shortened
), rivals AS (
    SELECT near.word, count(*) AS n_near, max(n) AS most,
           first(other ORDER BY n DESC, other) AS best
    FROM near JOIN words ON other = words.word
    GROUP BY near.word
), forms AS MATERIALIZED (
    SELECT word, if(most >= 2 * n, best, NULL) AS form, n, coalesce(n_near, 0) AS n_near,
           if(most >= 2 * n, most, NULL) AS form_n
    FROM words LEFT JOIN rivals USING (word)
), roots AS (
    SELECT word, word AS root FROM forms WHERE form IS NULL
    UNION ALL
    SELECT forms.word, root FROM forms JOIN roots ON form = roots.word
)
SELECT word, form, root, n, n_near, form_n FROM forms JOIN roots USING (word)
"""

SPELLING_VARIANTS_SQL = (
    f"WITH occurrences AS ({LETTER_RUNS_SQL}) FROM ({SPELLING_GROUPS_SQL})"
)
