"""Spark jobs for piezometer field-inspection data.

Two families of jobs:

* the instrument snapshot: one company's active instruments with their latest
  inspection, legacy text cleaned, published as one JSON array per type;
* the reading/photo reconciliation: broker messages grouped into bursts, photos
  matched to readings, stored and catalogued, enriched batches delivered.

Everything is expressed with DataFrame operations so that Spark partitions,
shuffles and optimises the work.
"""

__version__ = "0.1.0"
