"""Reusable DataFrame operators: filters, lookups, aggregates, top-k and ordered numbering."""
