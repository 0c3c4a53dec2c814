"""DataFrame -> DataFrame steps of the warehouse: staging, star, reports, checks."""
