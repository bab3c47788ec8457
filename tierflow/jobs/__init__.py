"""Ready-made jobs over a folder of the decision tables.

Each job is a function ``(spark, folder) -> DataFrame``. Reports are lazy
plans over the tables. Jobs that write (loads, publishes, streams) work in
a fresh folder under the session's shared folder (``spark.checkpoint.dir``),
starting from copies of the given tables, and return what they wrote, read
back. Where a report's result can be stated in plain SQL, the SQL sits
beside the job as a ``*_SQL`` constant over views named after the tables.
"""

import datetime

# The load time, and the end of the whole span, that the SQL statements beside the jobs are written for.
# Jobs take theirs as arguments (see plans.settled_load_ts for live loads).
SQL_LOAD_TS = datetime.datetime(2024, 1, 24, 0, 0, 0)
SQL_SPAN_END = datetime.datetime(2024, 2, 1, 0, 0, 0)
