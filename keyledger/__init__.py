"""keyledger: DataFrame jobs over keyed record streams.

The package turns raw topic records (``key, value, topic, partition, offset,
timestamp``) into the tables a stream-processing team maintains: word counts,
latest-value tables, running balances, retraction-aware regroup counts,
document upserts, as-of enrichment and schema conformance.  Every job is a
Spark plan (DataFrame API, built-in expressions) that works the same over a
batch replay of a topic and, where marked, over a Structured Streaming source.

Layout:

* ``functions`` - column expressions (text, JSON, time, record ids).
* ``sources`` - topic readers and sinks (append, changelog, upsert, console).
* ``operators`` - reusable DataFrame operators (latest-by-key, skew-safe
  running aggregates, regroup deltas, as-of join, checked broadcast, folds).
* ``plans`` - the end-to-end jobs, each a ``(spark, root)`` entry point plus
  the DataFrame transforms it is built from.
* ``streaming`` - continuous forms of the jobs: named queries, checkpoints,
  state functions and idempotent batch sinks.
"""

__version__ = "0.1.0"


def _ship_functions_by_value() -> None:
    """Send this package's Python functions to executors by value.

    Pandas UDFs and state functions defined here are pickled with their code,
    so executors need not have the package installed.
    """
    import sys

    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_functions_by_value()
