"""Payment fraud analytics on PySpark.

``functions``  column expressions for row-level signals and string parsing
``sources``    schema definitions, readers, writers and persisted tables
``operators``  DataFrame transformations: features, profiles, metrics, graphs
``models``     boosted trees and rule trees: training, scoring, explanation, persistence
``plans``      batch jobs that read a data directory and return a result
``streaming``  Structured Streaming jobs that incrementally update output tables
"""

__version__ = "0.1.0"
