"""Turn-order tracking for many tabletop encounters at once, as Spark jobs.

An encounter has a roster of characters and creatures. Participants enter an
active list with a priority (initiative), take turns in rounds, lose and regain
hit points and leave again. Rosters and active lists are stored as sheets;
everything else arrives as request logs. Every job in this package handles all
encounters in one distributed plan: request logs are joined, grouped and
windowed by encounter and entity, never looped over on the driver.

Modules:

* ``sources``   – typed readers for the sheets and logs, versioned stores.
* ``functions`` – column expressions (number parsing, tagged ids, time).
* ``operators`` – DataFrame-to-DataFrame operators (membership, hit points,
  turns, rosters, activity).
* ``plans``     – shared plan pieces (the encounter model, chunked scans).
* ``streaming`` – Structured Streaming versions of the live jobs.
* ``jobs``      – one function ``(spark, data_dir) -> DataFrame`` per job.
"""

__version__ = "0.1.0"


def _ship_by_value() -> None:
    """Send this package's functions to Python workers by value.

    Grouped-map and pandas UDFs defined here then run on executors that do
    not have the package installed; only pandas, numpy and pyarrow are needed
    there.
    """
    import sys

    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()
