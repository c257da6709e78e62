"""Campaign and report analytics for a card issuer's CRM data, built on Spark DataFrames.

The package turns the month-end and weekly CRM jobs into Spark jobs:

* ``sources``   declared schemas, table readers, parameter binding, run-log reader, JDBC reader
* ``functions`` column expressions (code folding, key parts, day keys, campaign ids, file names)
* ``operators`` reusable relational steps (keyed updates, suppression, list splitting, paging)
                and the sinks that write results from the executors
* ``plans``     the campaign, audience, report, ingest and run-log jobs
* ``streaming`` incremental versions of the outcome, purchase, dedupe and tally jobs
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
