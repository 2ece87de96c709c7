"""Reference DuckDB SQL over ``documents`` for the text queries that can be expressed in SQL."""

WITHOUT_BOILERPLATE = """
    WITH lines AS (
        SELECT doc_id, source, unnest(parts) AS line, unnest(range(len(parts))) AS number,
               trim(line, ' ' || chr(9) || chr(13)) AS bare
        FROM (SELECT *, string_split(text, chr(10)) AS parts FROM documents WHERE text != '')
    ), judged AS (
        SELECT *, bare != '' AND count(DISTINCT source) OVER (PARTITION BY bare) >= 10 AS goes
        FROM lines
    ), cleaned AS (
        SELECT doc_id, count(*) AS n_lines,
               coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (NOT goes), '') AS kept,
               list(number ORDER BY number) FILTER (goes) AS removed_lines
        FROM judged
        GROUP BY doc_id
    )
    SELECT doc_id, coalesce(kept, text) AS text, lang, source, n_chars,
           coalesce(n_lines, 0)::INTEGER AS n_lines,
           coalesce(removed_lines, [])::INTEGER[] AS removed_lines
    FROM documents LEFT JOIN cleaned USING (doc_id)
"""
