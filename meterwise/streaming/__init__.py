"""Structured Streaming versions of the loads.

Each query reads landed trip files as a stream with a fixed schema and
keeps its progress in a checkpoint folder, so a restart resumes where it
stopped. A landing may arrive in any number of files. The landing log is given
as a function that reads it, since it grows while a query runs; rows wait until
the log names their landing.

* ``bronze_ingest``       - each landing replaces its source month in bronze.
* ``clean_trips_stream``  - every arriving row through the silver rules, append only.
* ``zone_hour_earnings``  - running earnings per day, zone id and hour, where a
  newer landing of a month withdraws the older one's rows.
* ``late_row_alerts``     - per landing, the valid rows a date cursor would skip.
* ``shift_earnings``      - earnings and waits of each running shift, from a fleet's own trip log.
"""

from meterwise.streaming.shift_streams import read_shift_earnings, shift_earnings

__all__ = [
    "read_shift_earnings",
    "shift_earnings",
]
