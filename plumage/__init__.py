"""plumage: a PySpark engine for social-timeline ingest and analytics.

The library lands the paged timelines of tracked accounts, flattens the nested
posts into hashtag, annotation, mention and URL tables, labels each post with a
language-routed sentiment, reports schema drift between loads and publishes
the results for Spark SQL.  Everything is expressed with DataFrames, SQL and
Structured Streaming so that Catalyst plans the work and it scales out.

Layout:

* ``functions``  column expressions (time parsing, tag folding, sentiment).
* ``sources``    readers and writers (tables, raw JSON lines, API pages, sinks).
* ``operators``  DataFrame -> DataFrame transforms and reports.
* ``plans``      end-to-end jobs that take a data folder and return a result.
* ``streaming``  checkpointed streaming jobs over the landing area.
"""

__version__ = "0.1.0"


def _pickle_by_value() -> None:
    """Ship this package's code inside Python UDFs.

    Executors then need only PySpark, pandas and pyarrow installed, not this
    package on their path; the functions used by a UDF travel with it.
    """
    import sys

    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_pickle_by_value()
