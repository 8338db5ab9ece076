"""loopline: traffic-detector time-series analytics on Apache Spark.

Loop detectors report one record per counting interval.  This package loads
those records from simulator XML output into a day-partitioned Parquet table,
maintains the table (compaction, retention), and answers the usual questions
about the series -- trailing peaks and statistics, as-of lookups and linear
interpolation, gaps and completeness, and time-bucket rollups -- for every
detector at once, as Spark DataFrame jobs.

Layout:

* ``functions``  -- column expressions: UTC time arithmetic, text-to-number rules.
* ``sources``    -- table readers, the XML interval scan and the readings table
                    (partitioned writes, chunk listing, compaction, retention).
* ``operators``  -- DataFrame -> DataFrame building blocks.
* ``plans``      -- named jobs over a folder of tables, one function each.
* ``streaming``  -- Structured Streaming versions of ingest and live rollups.
"""

__version__ = "0.1.0"
