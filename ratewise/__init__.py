"""ratewise: movie-rating and hotel-review analytics as composable Spark DataFrame jobs.

Modules:

* ``ratewise.functions``  - column expressions (field splitting, trimming, parsing, text cleaning, formatting)
* ``ratewise.sources``    - readers for the raw line inputs and writers for cleaned lines and reports
* ``ratewise.operators``  - reusable DataFrame operators (lookups, conditional aggregates, top-k, leaders)
* ``ratewise.plans``      - the analyses themselves (ratings, reviews, reports, data quality, incremental)
* ``ratewise.streaming``  - Structured Streaming versions of the jobs that must follow arriving files
"""

__version__ = "0.1.0"
