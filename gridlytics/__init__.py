"""gridlytics: Spark-native analytics for metered charging sessions and device telemetry.

The package is organised by layer:

* ``sources``   - reading the core tables, archives, public feeds and writing layers.
* ``functions`` - small Column-expression helpers (time arithmetic, geometry, codes).
* ``operators`` - DataFrame-in / DataFrame-out building blocks (quality rules,
  interval allocation, reports, features, forecasting, user demand, business rules).
* ``plans``     - end-to-end jobs that compose operators over the tables of one folder.
* ``streaming`` - Structured Streaming twins of the batch jobs.
"""

__version__ = "0.1.0"
