"""tierflow: layered, incremental loading of decision records on Spark.

Records arrive as JSON messages on a topic and move through four layers:

    topic -> staging -> raw (+ duplicate log) -> presentation -> production

Every step is a DataFrame plan: parsing with ``from_json``, high-water-mark
increments that Catalyst pushes into the Parquet scan, duplicate audits as
partially aggregated group-bys, and a publish that only switches production
to a new copy after its row count has been reconciled.

Subpackages:

* ``functions`` - column expressions (message codec, good-decision flag, UTC time).
* ``sources``   - readers and writers for tables, topic envelopes and JDBC.
* ``operators`` - DataFrame -> DataFrame transforms and reports.
* ``plans``     - the stored layer tables and the load, publish and cycle jobs.
* ``streaming`` - Structured Streaming versions of ingest and the layer loads.
* ``jobs``      - ready-made reports and jobs over a folder of the tables.
"""

__version__ = "0.1.0"
