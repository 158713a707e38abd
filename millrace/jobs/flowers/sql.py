"""DuckDB reference queries for the flower jobs that do not decode images."""

FLOWER_FOLDER_INGEST = """
SELECT file_path, modified_at, string_split(file_path, '/')[-2] AS folder_label,
       octet_length(content) AS content_bytes, sha256(content) AS content_sha256
FROM flower_images
"""

FLOWER_LABEL_INDEX = """
SELECT file_path, label,
       CASE WHEN label IS NOT NULL
            THEN (dense_rank() OVER (ORDER BY label NULLS LAST) - 1)::INTEGER END AS label_index,
       (SELECT count(DISTINCT label) FROM flower_images)::INTEGER AS num_classes
FROM flower_images
"""
