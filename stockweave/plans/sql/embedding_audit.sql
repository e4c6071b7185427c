-- Completed and pending vectors, widths and first/last component sums.
SELECT count(*) AS vectors,
       count(*) FILTER (WHERE embedding IS NOT NULL AND len(embedding) > 0) AS completed,
       count(*) FILTER (WHERE NOT coalesce(embedding IS NOT NULL AND len(embedding) > 0, false)) AS pending,
       CAST(min(CASE WHEN len(embedding) > 0 THEN len(embedding) END) AS INTEGER) AS min_width,
       CAST(max(CASE WHEN len(embedding) > 0 THEN len(embedding) END) AS INTEGER) AS max_width,
       sum(CASE WHEN len(embedding) > 0 THEN CAST(embedding[1] AS DOUBLE) END) AS first_component_sum,
       sum(CASE WHEN len(embedding) > 0 THEN CAST(embedding[len(embedding)] AS DOUBLE) END) AS last_component_sum
FROM embeddings
