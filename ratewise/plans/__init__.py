"""The analyses: ratings, reviews, reports, data quality and incremental maintenance."""
