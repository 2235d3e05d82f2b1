WITH RECURSIVE components AS (
    SELECT vec_id, generate_subscripts(embedding, 1) AS dimension, floor(64 * unnest(embedding)::DOUBLE)::BIGINT AS x
    FROM embeddings
    WHERE len(embedding) = 64 AND len(list_filter(embedding, lambda x: isfinite(x))) = 64
), first_centroids AS (
    SELECT vec_id, (row_number() OVER (ORDER BY sha256('1:' || vec_id)) - 1)::INTEGER AS cluster
    FROM components
    WHERE dimension = 1
    QUALIFY cluster < 16
), centroids AS (
    SELECT 0 AS moves, cluster, dimension, x AS c FROM first_centroids JOIN components USING (vec_id)
    UNION ALL
    SELECT moves + 1, cluster, dimension, coalesce(mean, c)
    FROM centroids
    LEFT JOIN (
        SELECT cluster, dimension, floor(avg(x))::BIGINT AS mean
        FROM (
            SELECT vec_id, cluster
            FROM components JOIN centroids USING (dimension)
            GROUP BY vec_id, cluster
            QUALIFY row_number() OVER (PARTITION BY vec_id ORDER BY sum((x - c) * (x - c)), cluster) = 1
        ) JOIN components USING (vec_id)
        GROUP BY cluster, dimension
    ) USING (cluster, dimension)
    WHERE moves < 3
), members AS (
    SELECT vec_id, cluster, sum((x - c) * (x - c))::BIGINT AS distance,
        sha256(string_agg(c, ',' ORDER BY dimension)) AS centroid_sha256
    FROM components JOIN centroids USING (dimension)
    WHERE moves = 3
    GROUP BY vec_id, cluster
    QUALIFY row_number() OVER (PARTITION BY vec_id ORDER BY distance, cluster) = 1
)
SELECT vec_id, cluster, distance,
    (sum(distance) OVER (PARTITION BY cluster))::BIGINT AS cluster_inertia,
    (sum(distance) OVER ())::BIGINT AS inertia,
    centroid_sha256
FROM members
