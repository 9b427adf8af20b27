"""hirelake: job-posting analytics on Spark.

Raw postings from three differently shaped feeds are parsed, normalised,
tagged and merged into company and post tables; serving queries (listings,
facets, documents, recommendations) and event jobs (likes, views) run on top
of those tables.  Everything is written with the DataFrame API so Catalyst and
AQE pick joins, shuffles and partition sizes.
"""

__version__ = "0.1.0"


def _ship_code_with_tasks() -> None:
    """Pickle the package's functions by value, so Python workers that run
    ``mapInPandas`` / ``applyInPandas`` code need no installed copy of it."""
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_code_with_tasks()
