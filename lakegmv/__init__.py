"""Auditable GMV and revenue analytics over marketplace CDC logs, as Spark DataFrame jobs.

Three change-data-capture logs (purchases, purchase items, purchase extra
info) are validated, reduced to their newest version per key and joined into a
purchase state; GMV-eligible purchases are appended daily to an immutable,
partitioned snapshot history, which answers GMV per day and subsidiary now or
as known on any past date. Revenue rankings and data-quality reports read the
same logs.
"""

__version__ = "0.1.1"
