"""liftlens: segmented A/B-test analysis of marketplace orders on Apache Spark.

Subpackages:

* ``sources``   - landed tables, raw export files, the order feed and assignment archives
* ``functions`` - column expressions (instants and weeks, item lists, t-test p-values)
* ``operators`` - DataFrame-to-DataFrame steps (cleaning, lifecycle, joins, metrics, tests)
* ``plans``     - the readout and other jobs composed from operators
* ``streaming`` - Structured Streaming versions of the order upsert and derived tables
"""

__version__ = "0.1.0"
