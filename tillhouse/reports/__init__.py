"""Business and data-quality reports over the warehouse layers."""
