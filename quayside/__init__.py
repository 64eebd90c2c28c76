"""quayside: a Spark-native loader from a file landing zone into warehouse tables.

A load reads files (or landed lines) under a declared schema, creates the
target table or adds new columns to it, and appends, truncates, rebuilds or
upserts its rows.  Upsert keeps late data from overwriting newer rows.  Key
audits, column profiles, bucketed / sorted / Z-ordered layouts and
incremental loading of newly arrived files complete the toolkit.
"""

from quayside.operators.load import load, read_table
from quayside.plans.spec import LoadOptions, LoadSpec

__all__ = ["LoadOptions", "LoadSpec", "load", "read_table"]
