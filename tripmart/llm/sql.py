"""Brute-force DuckDB SQL references for selected corpus queries. Tests compare their results on small tables."""


def _connected_components_sql(ids_query: str) -> str:
    """Build CTEs that map each id in ``ids_query`` to the minimum id reachable via bidirectional ``links`` (a, b)."""
    return f"""
reached(id, other) AS (SELECT id, id FROM ({ids_query}) UNION SELECT id, b FROM reached JOIN links ON a = other),
components AS (SELECT id, min(other) AS component_id FROM reached GROUP BY id)"""


NEAR_DUPLICATE_GROUPS = rf"""
WITH RECURSIVE words AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+') AS words
    FROM documents),
shingles AS (
    SELECT DISTINCT doc_id,
           unnest([concat_ws(' ', words[i], words[i + 1]) FOR i IN range(1, greatest(len(words), 2))]) AS shingle
    FROM words WHERE len(words) > 0),
sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
links AS MATERIALIZED (
    SELECT x.doc_id AS a, y.doc_id AS b FROM sized x JOIN sized y USING (shingle)
    GROUP BY a, b, x.size, y.size HAVING 100 * count(*) >= 80 * (x.size + y.size - count(*))),
{_connected_components_sql("SELECT doc_id AS id FROM documents")}
SELECT id AS doc_id, count(shingle) AS n_shingles, component_id, id = component_id AS kept
FROM components LEFT JOIN shingles ON doc_id = id GROUP BY id, component_id
"""

BEST_MATCHES = r"""
WITH counts AS (
    SELECT doc_id, term, count(*) AS tf
    FROM (SELECT doc_id, unnest(regexp_extract_all(lower(text), '[\pL\pM\pN]+')) AS term FROM documents) GROUP BY ALL),
postings AS (
    SELECT *, (SELECT count(*) FROM documents) AS docs, count(*) OVER (PARTITION BY term) AS df,
           sum(tf) OVER (PARTITION BY doc_id) / sum(tf) OVER () AS share_of_terms
    FROM counts),
impacts AS (
    SELECT doc_id, term, ceil(1e6 * ln(1 + (docs - df + 0.5) / (df + 0.5))
                              * tf * 2.2 / (tf + 1.2 * (0.25 + 0.75 * share_of_terms * docs))) AS points
    FROM postings),
scores AS (
    SELECT asked.doc_id AS query_id, impacts.doc_id, sum(points) / 1e6 AS score
    FROM counts asked JOIN impacts USING (term) WHERE asked.doc_id % 50 = 0 GROUP BY ALL)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, doc_id))::INTEGER AS rank, doc_id, score
FROM scores QUALIFY rank <= 10
"""

EMBEDDING_GROUPS = f"""
WITH RECURSIVE usable AS MATERIALIZED (
    SELECT vec_id, label, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding) AND len([x FOR x IN embedding IF x <> 0]) > 0),
links AS MATERIALIZED (
    SELECT x.vec_id AS a, y.vec_id AS b FROM usable x JOIN usable y USING (label)
    WHERE a <> b AND list_cosine_similarity(x.vector, y.vector) >= 0.98),
{_connected_components_sql("SELECT vec_id AS id FROM embeddings")}
SELECT id AS vec_id, count(b) AS n_links, component_id, id = component_id AS kept
FROM components LEFT JOIN links ON a = id GROUP BY id, component_id
"""

TEXTS_WITHOUT_REPEATED_LINES = r"""
WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS place
    FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents)),
filled AS (
    SELECT *, regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS content
    FROM lines WHERE content <> ''),
windows AS (
    SELECT doc_id, place, lead(place, 2) OVER onward AS last_place,
           [content, lead(content) OVER onward, lead(content, 2) OVER onward] AS contents
    FROM filled WINDOW onward AS (PARTITION BY doc_id ORDER BY place) QUALIFY last_place IS NOT NULL),
covered AS (
    SELECT DISTINCT doc_id, unnest(range(place, last_place + 1)) AS place, true AS is_covered
    FROM (SELECT * FROM windows QUALIFY row_number() OVER (PARTITION BY contents ORDER BY doc_id, place) > 1)),
cut AS (
    SELECT doc_id, count(*) AS n_lines, count(is_covered) AS n_removed_lines,
           coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (is_covered IS NULL), '') AS kept
    FROM lines LEFT JOIN covered USING (doc_id, place) GROUP BY doc_id)
SELECT doc_id, kept AS text, lang, source, length(kept) AS n_chars,
       coalesce(n_lines, 0) AS n_lines, coalesce(n_removed_lines, 0) AS n_removed_lines
FROM documents LEFT JOIN cut USING (doc_id)
"""
