"""rosterflow: point-in-time rosters and delimited feeds on Spark.

The package turns effective-dated HR, student and contact records into
point-in-time rosters, renders them as delimited feed files, and keeps a
token ledger from a call log.  Everything is expressed with the DataFrame
API so Catalyst plans it and the work is distributed by Spark.

Layout:

* ``sources``   fixed table schemas, validated scans, atomic table and feed sinks
* ``functions`` column expressions (formatting, defaults, recodes)
* ``operators`` reusable DataFrame operators (as-of selection, ranking,
  strict enrichment, interval stabbing, approximate distinct counts)
* ``plans``     the staff, student, token-ledger and audit jobs
* ``streaming`` Structured Streaming upkeep of derived tables
"""

__version__ = "0.1.0"
