-- uses: market_pairs unit_name_vectors
SELECT market, merchant_name, company_name,
       (row_number() OVER (PARTITION BY market, merchant_name ORDER BY cosine DESC, company_name))::INT AS neighbor_rank, cosine
FROM (SELECT p.*, round(list_dot_product(m.unit_vector, c.unit_vector), 6) AS cosine
      FROM market_pairs p
      JOIN unit_name_vectors m ON m.raw_name = merchant_name
      JOIN unit_name_vectors c ON c.raw_name = company_name)
QUALIFY neighbor_rank <= 10
