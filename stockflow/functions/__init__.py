"""Column expressions shared by the operators: validation, statuses, rounding."""

import datetime as _dt

from pyspark.sql import Column as _Column
from pyspark.sql import functions as _F


def ntz(value: _dt.datetime) -> _Column:
    """A zone-less timestamp literal.

    Built from the ISO text, so neither the Python process's nor the
    session's time zone can shift it.
    """
    return _F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")
