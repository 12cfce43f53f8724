"""DuckDB equivalents of the corpus queries that can be expressed in SQL, over the same tables."""

HAMMING_NEIGHBOURS = """
WITH codes AS (
    SELECT vec_id, array_to_string([if(x > 0 AND NOT isnan(x), '1', '0') FOR x IN embedding], '')::BIT AS code
    FROM embeddings WHERE len(embedding) > 0
), pairs AS (
    SELECT asking.vec_id AS query_id, codes.vec_id, bit_count(xor(asking.code, codes.code))::INTEGER AS distance
    FROM codes AS asking JOIN codes ON asking.vec_id <> codes.vec_id
    WHERE asking.vec_id % 20 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY distance, vec_id))::INTEGER AS rank,
       vec_id, distance
FROM pairs QUALIFY rank <= 10
"""
