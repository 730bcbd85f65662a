"""DataFrame transformations for cleaning, enrichment, data marts and reporting."""
