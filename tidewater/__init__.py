"""tidewater: load record streams into catalog tables and keep keyed word and
record counts, expressed as Spark DataFrame, SQL and Structured Streaming jobs.

Subpackages:

* ``sources``   - bounded and streaming readers for record feeds and text lines
* ``functions`` - column expressions (lower-casing, splitting, tokenizing)
* ``operators`` - DataFrame transforms (record mapping, projections, keyed
  aggregates, running sums, user functions, sketches)
* ``sinks``     - catalog/table management and batch writers
* ``streaming`` - checkpointed stream appends and stateful stream jobs
* ``plans``     - end-to-end jobs over a folder of input tables
"""

__all__ = ["schemas", "workspace"]
