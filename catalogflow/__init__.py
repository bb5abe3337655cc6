"""catalogflow: build and analyse an open-data portal's dataset catalog on Apache Spark.

The library turns paged catalog API responses into landed page files, a cleaned
one-row-per-dataset catalog and a set of insight tables.  Every step is a
DataFrame-to-DataFrame or Column-to-Column function so that Catalyst can plan
the whole job, push filters into the scans and prune unused columns.

Layout:

* ``functions``  -- column expressions (field access, stripping, dates, tags).
* ``sources``    -- reading responses, landed pages and exports; writing sinks.
* ``operators``  -- table operators (flatten, clean, deduplicate, insights ...).
* ``plans``      -- complete jobs that read the catalog tables and return results.
* ``streaming``  -- Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
