"""DataFrame -> DataFrame transformations: cleaning, enrichment, marts,
reports, data-quality checks and profiles. None of them writes."""
