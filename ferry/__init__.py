"""ferry: declarative bulk table transfer on Spark.

A transfer config names source and target tables. ferry filters source rows,
matches and converts columns by name, checks the target's declared constraints
and loads the target by replacing, appending, batching by key or continuing
from a high-water mark. Every state change of every job lands in an
append-only ledger that can be queried as a DataFrame.
"""

__version__ = "0.1.0"
