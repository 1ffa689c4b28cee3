-- For every hundredth embedding the ten whose signs differ least, by comparing it with all.
WITH codes AS (
    SELECT DISTINCT vec_id, array_to_string([if(x > 0 AND NOT isnan(x), '1', '0') FOR x IN embedding], '')::BIT AS code
    FROM embeddings
    WHERE vec_id IS NOT NULL AND len(embedding) > 0
), distances AS (
    SELECT asked.vec_id AS query_id, other.vec_id AS neighbor_id, bit_count(xor(asked.code, other.code)) AS distance
    FROM codes AS asked, codes AS other
    WHERE asked.vec_id % 100 = 0
)
SELECT
    query_id,
    row_number() OVER (PARTITION BY query_id ORDER BY distance, neighbor_id) AS rank,
    neighbor_id,
    distance::BIGINT AS distance
FROM distances
QUALIFY rank <= 10
