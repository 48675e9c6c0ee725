"""Build, translate, audit and catalog clinical codelists with Spark."""

import sys

from pyspark import cloudpickle

from codeweft.sources.inputs import Source
from codeweft.storage.database import Database, DatabaseStore
from codeweft.storage.output import Destination, FilesRefused
from codeweft.storage.store import FolderStore

__all__ = [
    "Database",
    "DatabaseStore",
    "Destination",
    "FilesRefused",
    "FolderStore",
    "Source",
]

# Pickle task-side helpers by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
