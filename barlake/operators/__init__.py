"""DataFrame operators: cleaning, warehouse, reports, statistics, features and models."""
