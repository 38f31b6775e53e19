"""Spark-native analytics for Twenty20 cricket league data.

The package turns three raw feeds (match summaries, ball-by-ball commentary rows and bowling
scorecards) into typed tables, profiles and league reports. Every operator takes and returns a
lazy ``DataFrame`` built from Spark's own functions, so Catalyst decides the physical plan.

Layout:

* ``sources``   -- table and CSV readers, declared schemas
* ``functions`` -- column expressions (text parsing, cricket arithmetic)
* ``operators`` -- generic DataFrame operators (profiling, quantiles, ranking, distributions)
* ``plans``     -- the cricket jobs built from the operators, one function per report
* ``streaming`` -- Structured Streaming jobs over the live ball feed
"""

__version__ = "0.1.0"
