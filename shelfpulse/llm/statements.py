"""DuckDB SQL reference implementations of the corpus operators, written for clarity rather than speed."""

WORD_OCCURRENCES_SQL = r"""
SELECT doc_id, translate(unnest(regexp_extract_all(text, '[A-Za-z\x{C0}-\x{FF}]+')),
    'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS word
FROM documents
"""


def build_spelling_groups_sql(occurrences_sql: str) -> str:
    """Build the spelling groups query. Neighbours match after deleting one character from one word, or both at the same index."""
    return f"""
WITH RECURSIVE words AS MATERIALIZED (
    SELECT word, count(*) AS n FROM ({occurrences_sql}) WHERE length(word) >= 5 GROUP BY word HAVING n >= 3),
shortened AS MATERIALIZED (
    SELECT word, place, left(word, place) || substr(word, place + 2) AS remainder
    FROM (SELECT word, unnest(range(length(word))) AS place FROM words)),
deleted AS (SELECT word, remainder FROM shortened WHERE remainder IN (SELECT word FROM words)),
near AS (
    SELECT a.word, b.word AS other FROM shortened a JOIN shortened b USING (place, remainder) WHERE a.word <> b.word
    UNION SELECT word, remainder FROM deleted UNION SELECT remainder, word FROM deleted),
best AS (
    SELECT near.word, count(*) AS n_near, first(other ORDER BY n DESC, other) AS other, max(n) AS other_n
    FROM near JOIN words ON other = words.word GROUP BY near.word),
formed AS MATERIALIZED (
    SELECT word, CASE WHEN other_n >= 2 * n THEN other END AS form, n, coalesce(n_near, 0) AS n_near,
        CASE WHEN other_n >= 2 * n THEN other_n END AS form_n
    FROM words LEFT JOIN best USING (word)),
chains(word, root, onward) AS (
    SELECT word, word, form FROM formed
    UNION ALL SELECT chains.word, formed.word, form FROM chains JOIN formed ON onward = formed.word)
SELECT word, form, root, n, n_near, form_n FROM formed JOIN chains USING (word) WHERE onward IS NULL
"""


SPELLING_GROUPS_SQL = build_spelling_groups_sql(WORD_OCCURRENCES_SQL)


def build_conversation_digests_sql(turns_table: str) -> str:
    """Build the conversation digests query, omitting the formatted length because it depends on the chat template."""
    order_by = "ORDER BY turn NULLS LAST, role, text"
    return f"""
SELECT conv_id, n_turns, sha256(turn_text) AS turns_sha256, length(loss_text) AS loss_chars,
    sha256(loss_text) AS loss_sha256
FROM (
    SELECT conv_id, count(*) AS n_turns, string_agg(role || chr(10) || text || chr(10), '' {order_by}) AS turn_text,
        string_agg(CASE WHEN role = 'assistant' THEN text ELSE '' END, '' {order_by}) AS loss_text
    FROM (SELECT conv_id, turn, coalesce(role, '') AS role, coalesce(text, '') AS text FROM {turns_table})
    GROUP BY conv_id)
"""


CONVERSATION_DIGESTS_SQL = build_conversation_digests_sql("conversations")
