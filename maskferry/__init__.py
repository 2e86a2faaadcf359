"""maskferry: copy tables into a data lake with their sensitive columns protected.

The library reads a source table (JDBC database, catalog table, CSV exports),
replaces the chosen sensitive columns in place -- either with tokens from a
protection service called in bounded batches from the executors, or with
AES-GCM ciphertext computed inside Spark -- appends the result as lossless
delimited text and registers an external table over it.

Every step is also a DataFrame operator of its own:

* ``maskferry.operators``  column selection, text forms, protection, numbering,
  service-message encoding and validation, profiling of sources;
* ``maskferry.sources``    JDBC, catalog, CSV-file and raw CSV-line readers;
* ``maskferry.sinks``      delimited-text append and external-table registration;
* ``maskferry.plans``      end-to-end migrations and settings resolution;
* ``maskferry.streaming``  the same migrations as restartable streams;
* ``maskferry.functions``  small per-value helpers used inside tasks.
"""

__version__ = "0.1.0"


def _pickle_by_value() -> None:
    # Python workers on a cluster may not have this package installed: functions
    # shipped to them (service calls, CSV record parsing) travel by value.
    import sys

    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_pickle_by_value()
