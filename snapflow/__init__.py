"""snapflow: snapshot ingestion, change capture and record reconciliation on Spark.

The package is a set of DataFrame-to-DataFrame operators plus the jobs built
from them:

* ``snapflow.sources`` and ``snapflow.sinks`` read and write JDBC tables,
  catalog tables, Parquet, ORC and lossless delimited text.
* ``snapflow.operators`` holds the relational building blocks: whole-row
  set difference, sequence numbering, schema conforming, time windows and
  the key and tolerance joins used to reconcile flight records.
* ``snapflow.functions`` holds column-level helpers (strict time parsing,
  match keys, JSON fields, generated ids, tokenising).
* ``snapflow.plans`` assembles the jobs: initial and incremental loads,
  exports, audits and the flight merges.
* ``snapflow.streaming`` counts words per one-second batch of a line stream.
"""

__version__ = "0.1.0"
