"""Reusable DataFrame operators: relational, aggregate, ranking, matrix, clustering, neighbours."""
