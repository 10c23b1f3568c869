"""workledger: batch and streaming analytics over an HR database export, on Spark.

The package turns the export's tables (departments, employees, projects and the
weekly-hours assignment log) and its raw CSV shards into reports, audits and
typed datasets. Everything is expressed with DataFrame operations so that
Catalyst plans it and the work spreads over the cluster.

Layout:
    sources    readers of the stored tables and CSV exports, writers of outputs
    functions  column expressions: list splitting, JSON profiles, name keys
    operators  reusable DataFrame-to-DataFrame steps (effort, versions, trees)
    plans      the named jobs, each a function of (spark, data folder)
    streaming  Structured Streaming versions of the assignment jobs
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
