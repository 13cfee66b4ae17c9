"""Density-based analysis of large point tables on Spark.

Subpackages: ``functions`` (distance and display-scale expressions),
``sources`` (readers, cleaners and writers), ``operators`` (distance joins,
neighbour statistics, connected components, clustering, prediction, tiles,
summaries), ``plans`` (end-to-end jobs, fleet analyses, models, the catalog of
standard analyses) and ``streaming`` (Structured Streaming jobs).
"""

__version__ = "0.1.0"
