"""matchlake: esports match statistics on Spark.

The library turns stored web pages into all-string raw tables, types and
de-duplicates them, loads new games incrementally with a run log and a
failure ledger, and computes rosters, player roles, champion pools, draft
tendencies and pick, ban and win rates.  Every step is a DataFrame function,
so a whole build composes into Spark plans that Catalyst optimises and the
cluster runs.

Layout:

* ``functions``  column expressions that parse and clean scraped text
* ``sources``    table reading and writing, the run log and stored pages
* ``operators``  the HTML walk, raw landing and key de-duplication
* ``plans``      typed loads, analytic models, extraction and ingest jobs
* ``streaming``  game ingest as a Structured Streaming query
* ``jobs``       each job bound to a folder of raw tables, ``(spark, dir)``
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
