"""Relational building blocks: staging, case operators, lookups, quantiles."""
