"""ledgerlint: rule-based validation and repair of tables on Apache Spark.

Rules kept as data are compiled into DataFrame expressions and joins; each
detection run appends its violations to an append-only results ledger, and a
separate, restartable step applies the safe fixes to corrected snapshots and
flags the records that still need a person.
"""

__version__ = "0.1.0"
