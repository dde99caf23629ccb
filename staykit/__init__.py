"""staykit: lodging portfolio revenue analytics on Spark.

Bookings synced from a channel manager are spread into nightly revenue and
rolled up into occupancy, ADR and RevPAR; owner profit-and-loss statements,
monthly report datasets, channel and lead-time analysis, demand alerts and
rule-based price advice are all DataFrame functions that run over every
property at once.

Layout:

* ``sources``    typed scans of the stores and of landed API pages
* ``functions``  business constants and reusable Column expressions
* ``operators``  the analytic and ingest operators (DataFrame in, DataFrame out)
* ``plans``      jobs that chain operators, write snapshots and publish them
* ``streaming``  the incremental sync as a Structured Streaming query
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]
