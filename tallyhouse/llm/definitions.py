"""DuckDB reference queries that define the output of some `jobs` from their input tables. Not designed to scale."""

# Label each row of `nodes` (id) with the minimum id reachable via `links` (a, b), which lists edges in both directions.
_CONNECTED_COMPONENTS_SQL = """
reachable(id, other) AS (
    SELECT id, id FROM nodes
    UNION
    SELECT reachable.id, links.b FROM reachable JOIN links ON links.a = reachable.other
),
components AS (SELECT id, min(other) AS component_id FROM reachable GROUP BY id)
"""

# Unlike this exact query, the job uses LSH and misses a pair right at the threshold with probability 0.001.
DUPLICATE_EMBEDDINGS_SQL = f"""
WITH RECURSIVE nodes AS (SELECT vec_id AS id, label, embedding::DOUBLE[] AS vector FROM embeddings),
comparable AS MATERIALIZED (
    FROM nodes
    WHERE list_bool_and([coalesce(isfinite(x), false) FOR x IN vector]) AND list_bool_or([x != 0 FOR x IN vector])
),
links AS MATERIALIZED (
    SELECT a.id AS a, b.id AS b
    FROM comparable a JOIN comparable b ON a.label = b.label AND len(a.vector) = len(b.vector) AND a.id != b.id
    WHERE list_cosine_similarity(a.vector, b.vector) >= 0.93
),
{_CONNECTED_COMPONENTS_SQL}
SELECT id AS vec_id, (SELECT count(*) FROM links WHERE a = id) AS n_links, component_id, id = component_id AS kept
FROM components
"""

SIMILAR_DOCUMENTS_SQL = rf"""
WITH RECURSIVE nodes AS (
    SELECT doc_id AS id, translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS lowered,
        regexp_extract_all(lowered, '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
shingles AS MATERIALIZED (
    SELECT DISTINCT id, shingle FROM (
        SELECT id, unnest([
            concat_ws(' ', words[i], words[i + 1], words[i + 2], words[i + 3])
            FOR i IN generate_series(1, greatest(len(words) - 3, 1))
        ]) AS shingle
        FROM nodes WHERE len(words) > 0
    )
),
sizes AS (SELECT id, count(*) AS size FROM shingles GROUP BY id),
links AS MATERIALIZED (
    SELECT a, b
    FROM (SELECT x.id AS a, y.id AS b, count(*) AS common FROM shingles x JOIN shingles y USING (shingle) GROUP BY ALL)
    JOIN sizes x ON x.id = a
    JOIN sizes y ON y.id = b
    WHERE 100 * common >= 85 * (x.size + y.size - common)
),
{_CONNECTED_COMPONENTS_SQL}
SELECT id AS doc_id, coalesce(size, 0) AS n_shingles, component_id FROM components LEFT JOIN sizes USING (id)
"""
