"""telemetra: sensor-reading pipelines on Apache Spark.

Loads JSON readings into raw (bronze), typed (silver) and summary (gold) tables,
changes rows in bulk, reads and restores earlier table versions, keeps an audit
log of job runs, and runs the reporting, streaming and modelling jobs built on
those tables. Every job is a DataFrame plan; table rows never pass through the
Python driver.
"""

__version__ = "0.1.0"
