"""Spark jobs for company filings and financial statements.

The package turns landed filing and listing pages into typed tables, tracks
restatements so that every company and quarter resolves to its latest filing,
refreshes those tables incrementally and computes company snapshots and sector
drill-downs for a whole market at once.

Layout:

* ``functions``  -- ``Column -> Column`` helpers (name cleaning, parsing, formatting).
* ``sources``    -- reading and writing named tables, and extraction from HTML pages.
* ``operators``  -- ``DataFrame -> DataFrame`` building blocks.
* ``plans``      -- complete jobs that read a table root and return a result.
* ``streaming``  -- incremental refresh jobs built on Structured Streaming.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
