SELECT raw_name, vector_id, sqrt(list_sum([x::DOUBLE * x::DOUBLE FOR x IN embedding])) AS norm,
       [if(norm = 0, 0, x::DOUBLE / norm) FOR x IN embedding] AS unit_vector
FROM name_vectors
WHERE len(embedding) = 64 AND len([x FOR x IN embedding IF isfinite(x)]) = 64
QUALIFY row_number() OVER (PARTITION BY raw_name ORDER BY vector_id DESC) = 1
