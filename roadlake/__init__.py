"""roadlake: a Spark-native accident data lake.

The library lands a raw road-accident export in reproducible dated batches
(bronze), types and normalizes it into a date-partitioned table (silver),
publishes it to the catalog, ranks places and dates (marts), trains and applies
a random-forest severity model, and reports accuracy and confusion matrices.

Everything is expressed as DataFrame, Spark SQL, Structured Streaming or MLlib
operations so that Catalyst plans the work and it scales out with the cluster.

Layout:

- ``functions``  column expressions: parsing, normalizing, hashing, formatting
- ``sources``    readers and writers: CSV, dated bronze folders, partitioned
                 silver, catalog tables, metrics documents
- ``operators``  DataFrame -> DataFrame building blocks: cleaning, marts,
                 evaluation, sketches, the severity model
- ``plans``      end-to-end jobs over a lake root, and query entry points that
                 take a folder of input tables
- ``streaming``  continuous versions of the cleaning and counting jobs
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
