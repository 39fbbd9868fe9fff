"""Reference SQL (DuckDB dialect) for the word-count reports."""

# Tokens of a text: split on runs of the 29 separator code points, empty pieces dropped.
TOKEN_SPLIT = (
    "list_filter(regexp_split_to_array({text}, "
    "'[\\x{{9}}-\\x{{d}}\\x{{1c}}-\\x{{20}}\\x{{85}}\\x{{a0}}\\x{{1680}}\\x{{2000}}-\\x{{200a}}"
    "\\x{{2028}}\\x{{2029}}\\x{{202f}}\\x{{205f}}\\x{{3000}}]+'), lambda x: x <> '')"
)

_LINE_TOKENS = f"SELECT line_id, file_name, {TOKEN_SPLIT.format(text='line')} AS toks FROM text_lines"

LINE_TOKENS_SQL = f"""
SELECT line_id, CAST(generate_subscripts(toks, 1) AS INTEGER) AS position, unnest(toks) AS token
FROM ({_LINE_TOKENS})
"""

WORD_COUNTS_SQL = f"""
SELECT word, count(*) AS count FROM (SELECT unnest(toks) AS word FROM ({_LINE_TOKENS})) GROUP BY word
"""

TOP_WORDS_PER_FILE_SQL = f"""
WITH c AS (
    SELECT file_name, word, count(*) AS count
    FROM (SELECT file_name, unnest(toks) AS word FROM ({_LINE_TOKENS})) GROUP BY file_name, word
)
SELECT file_name, CAST(row_number() OVER (PARTITION BY file_name ORDER BY count DESC, word ASC) AS INTEGER) AS rank,
       word, count
FROM c QUALIFY rank <= 10
"""

DISTINCT_WORD_COUNT_SQL = f"""
SELECT count(word) AS tokens, count(DISTINCT word) AS distinct_words
FROM (SELECT unnest(toks) AS word FROM ({_LINE_TOKENS}))
"""

# Exact top ten words: what the approximate report may return exactly.
TOP_TEN_WORDS_SQL = f"""
SELECT word, count(*) AS count FROM (SELECT unnest(toks) AS word FROM ({_LINE_TOKENS}))
GROUP BY word ORDER BY count DESC, word ASC LIMIT 10
"""

CHARACTERISTIC_WORDS_SQL = f"""
WITH c AS (
    SELECT file_name, word, count(*) AS count
    FROM (SELECT file_name, unnest(toks) AS word FROM ({_LINE_TOKENS})) GROUP BY file_name, word
),
scored AS (
    SELECT *, count(*) OVER (PARTITION BY word) AS files,
           round(count * ln((SELECT count(DISTINCT file_name) FROM c) / count(*) OVER (PARTITION BY word)), 6) AS score
    FROM c
)
SELECT file_name, CAST(row_number() OVER (PARTITION BY file_name ORDER BY score DESC, word ASC) AS INTEGER) AS rank,
       word, count, files, score
FROM scored WHERE score > 0 QUALIFY rank <= 10
"""
