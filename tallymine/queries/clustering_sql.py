"""DuckDB SQL for the presence and silhouette queries. Clustering results are covered by property tests instead."""

RECORD_FIELDS = """(
    SELECT record_id, list_transform(string_split(record_text, ','), lambda field: trim(field, ' ')) AS fields
    FROM plant_records WHERE record_text <> '')"""

REGION_MENTIONS = f"""(
    FROM (SELECT record_id, fields[1] AS species, unnest(fields[2:]) AS region_code FROM {RECORD_FIELDS})
    WHERE species <> '' AND region_code <> '')"""

MEMBERSHIPS = f"SELECT species, region_code, count(*) AS n_mentions FROM {REGION_MENTIONS} GROUP BY ALL"

PRESENCE_FLAGS = f"""
SELECT species, count(n_mentions)::INT AS n_regions,
       string_agg((n_mentions NOTNULL)::INT, ',' ORDER BY region_code) AS flags
FROM (SELECT DISTINCT species FROM {REGION_MENTIONS}) JOIN (SELECT DISTINCT region_code FROM {REGION_MENTIONS}) ON true
LEFT JOIN ({MEMBERSHIPS}) USING (species, region_code) GROUP BY species
"""

REGION_STATUSES = f"""
SELECT region_code, min(region_name) AS region_name, count(DISTINCT species) AS n_species,
       CASE WHEN n_species = 0 THEN 'unused' WHEN count(region_list.region_code) = 0 THEN 'unlisted'
            ELSE 'listed' END AS status
FROM {REGION_MENTIONS} FULL JOIN region_list USING (region_code) GROUP BY 1
"""

REGION_SIMILARITIES = f"""
WITH ranges AS (SELECT *, count(*) OVER (PARTITION BY region_code) AS n FROM ({MEMBERSHIPS}))
SELECT a.region_code AS region_a, b.region_code AS region_b, a.n AS n_a, b.n AS n_b, count(*) AS n_both,
       n_both / (n_a + n_b - n_both) AS jaccard
FROM ranges AS a JOIN ranges AS b USING (species) WHERE a.region_code < b.region_code GROUP BY 1, 2, 3, 4
"""


def _pairwise_silhouettes_sql(points_sql: str) -> str:
    """Build a query for the silhouette score of each (id, cluster, vector) row from all pairwise squared distances."""
    return f"""
    WITH points AS (
        FROM ({points_sql}) WHERE cluster NOTNULL AND len(list_filter(vector, lambda x: isfinite(x))) = len(vector)),
    means AS (
        SELECT own.id, own.cluster, other.cluster AS towards, avg(list_distance(own.vector, other.vector) ** 2) AS d
        FROM points AS own JOIN points AS other ON own.id <> other.id GROUP BY ALL)
    SELECT id, cluster, first(towards ORDER BY d, towards) FILTER (towards <> cluster) AS neighbour,
           min(d) FILTER (towards = cluster) AS a, min(d) FILTER (towards <> cluster) AS b,
           if(a IS NULL OR a = b, 0, (b - a) / greatest(a, b)) AS score
    FROM means GROUP BY id, cluster HAVING b NOTNULL
    """


_FLOWERS = """
SELECT flower_id AS id, species AS cluster,
       [sepal_length_cm, sepal_width_cm, petal_length_cm, petal_width_cm] AS vector FROM flower_measurements
"""
_EMBEDDINGS = """
SELECT vec_id AS id, label AS cluster, embedding::DOUBLE[] AS vector FROM embeddings WHERE len(embedding) = 64
"""

SPECIES_SILHOUETTES = f"""
SELECT cluster AS species, count(*) AS n_points, avg(score) AS cluster_silhouette,
       sum(sum(score)) OVER () / sum(count(*)) OVER () AS silhouette
FROM ({_pairwise_silhouettes_sql(_FLOWERS)}) GROUP BY cluster
"""

EMBEDDING_SILHOUETTES = f"""
SELECT id AS vec_id, cluster AS label, neighbour AS nearest_label, score AS silhouette
FROM ({_pairwise_silhouettes_sql(_EMBEDDINGS)})
"""
