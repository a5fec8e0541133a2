"""pumpsight: failure analytics for fleets of water pumps on Apache Spark.

The package turns raw pump sensor deliveries into a clean, gap-filled history,
profiles and explores it, trains and tunes a boosted-tree failure classifier
on a rebalanced and reduced feature set, and scores the full history. Every
step is a DataFrame transformation that Spark plans and distributes; only small
fitted statistics (means, components, trial scores) ever reach the driver.

Sub-packages:

* ``sources``   - readers for the pump tables and the gateway CSV exports.
* ``functions`` - column expressions shared by many jobs (NaN handling, labels,
  seeded hashing, classification metrics).
* ``operators`` - reusable DataFrame -> DataFrame building blocks.
* ``plans``     - end-to-end jobs built from the operators.
* ``streaming`` - Structured Streaming versions of ingestion, merging, alerting.
"""

__version__ = "0.1.0"
