"""lakeferry: copy open-data portal datasets into a data lake with Spark.

The package turns the four steps of a portal copy -- fetch the dataset's
descriptor, page through its rows and stage them as CSV, publish a typed
table, record the table in a catalog -- into Spark jobs that run over many
datasets at once, plus the audits, profiles and reports a data team needs to
keep such a lake healthy.

Layout:

- ``sources``   readers for the crawl logs, the stage area and portal pages
- ``functions`` column expressions: JSON access, type inference, strict casts,
                lake paths, CSV text handling, scale-safe ranking
- ``operators`` DataFrame -> DataFrame transformations (descriptors, requests,
                pages, staged files, catalog, profiles, category model)
- ``plans``     jobs that write: staging, publishing, registering, whole copy
- ``streaming`` Structured Streaming versions of the continuous jobs
"""

import sys

from pyspark import cloudpickle

__all__ = ["__version__"]

__version__ = "0.1.0"

# Python code that runs inside Spark tasks (pandas UDFs, grouped functions) is
# shipped with the task by value, so executors need no installed copy of the
# package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
