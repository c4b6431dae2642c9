"""transitlake: bus-telemetry lakehouse jobs on Spark.

The package turns raw vehicle position records ("pings"), route timetables,
hourly air-quality and weather feed responses, position requests ("probes"),
reverse-geocoding replies and table commit logs into an enriched, load-
partitioned sensor table that can be audited, read as of an earlier load,
published and queried with Spark SQL, in batch or with Structured Streaming.

Layout:

* ``functions`` - column expressions (time parsing and formatting, coordinate
  keys, tag and reply parsing, deterministic ids).
* ``sources``   - readers and landing steps for each input.
* ``operators`` - temporal joins, trajectory operators, place lookups.
* ``plans``     - end-to-end pipelines (enrichment, positions, SQL reports).
* ``tables``    - the load-partitioned sensor table, exports and the catalog.
* ``audit``     - commit-log audits of existing tables.
* ``streaming`` - incremental forms of enrichment and positioning.
* ``jobs``      - runnable jobs of the form ``job(spark, data_dir)``.
"""

__version__ = "0.1.0"
