"""DuckDB SQL equivalents of the exact embedding queries."""

_CLUSTERS = """
    usable AS (
        SELECT vec_id, label, embedding::DOUBLE[] AS point FROM embeddings
        WHERE len(embedding) = 64 AND len(list_filter(embedding, lambda x: isfinite(x))) = 64
    ),
    members AS (SELECT * FROM usable WHERE label IS NOT NULL),
    centres AS (
        SELECT label, list(mean ORDER BY axis) AS centroid FROM (
            SELECT label, axis, avg(point[axis]) AS mean FROM members, range(1, 65) axes(axis) GROUP BY ALL)
        GROUP BY label
    )"""

NEAREST_CENTROID_ASSIGN = f"""
WITH {_CLUSTERS},
    nearest AS (
        SELECT vec_id, centres.label AS assigned_label, list_distance(point, centroid) ** 2 AS squared_distance
        FROM usable, centres
        QUALIFY row_number() OVER (PARTITION BY vec_id ORDER BY round(squared_distance, 9), centres.label) = 1
    )
SELECT vec_id, assigned_label, squared_distance FROM embeddings LEFT JOIN nearest USING (vec_id)"""

CLUSTER_SSE = f"""
WITH {_CLUSTERS}
SELECT *, sum(sse) OVER () AS total_sse FROM (
    SELECT label, count(*) AS cluster_size, centroid, sum(list_distance(point, centroid) ** 2) AS sse
    FROM members JOIN centres USING (label) GROUP BY label, centroid)"""

CLUSTER_SILHOUETTE = f"""
WITH {_CLUSTERS},
    means AS (
        SELECT own.vec_id, own.label = other.label AS is_own, avg(list_distance(own.point, other.point)) AS mean
        FROM members own JOIN members other ON own.vec_id <> other.vec_id
        GROUP BY own.vec_id, own.label, other.label
    ),
    sides AS (SELECT vec_id, min(mean) FILTER (is_own) AS a, min(mean) FILTER (NOT is_own) AS b FROM means GROUP BY ALL)
SELECT *, avg(silhouette) OVER () AS mean_silhouette FROM (
    SELECT vec_id, label, if(b IS NULL, NULL, coalesce((b - a) / nullif(greatest(a, b), 0), 0)) AS silhouette
    FROM members LEFT JOIN sides USING (vec_id))"""
