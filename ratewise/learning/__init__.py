"""Models learned from ratings and reviews: each is trained by Spark, saved in a folder and loaded for scoring."""
