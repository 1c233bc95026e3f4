"""tidemark: change-data-capture ingestion and reporting on Spark.

Hourly folders of glued JSON change events (insert, update, delete) are
split into records, parsed into envelopes, merged into change rows and kept
as a per-source change log partitioned by landing hour.  Current-state
snapshots (SCD type 1) are derived from the log by single or composite key.

Sub-packages:

* ``sources``   - source configuration and reading landed hour folders
* ``functions`` - column expressions (record splitting, value text, ordering)
* ``operators`` - DataFrame -> DataFrame steps of the pipeline
* ``sinks``     - change log, catalog registration and snapshot storage
* ``pipeline``  - batch jobs: hour ingestion, multi-source runs, replays
* ``streaming`` - Structured Streaming ingestion and monitors
* ``plans``     - ready-made jobs over the landing tables, one per report
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
