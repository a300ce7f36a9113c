"""Normal forms for matching names and emails.

Names match when equal after Unicode lower-casing and removal of trailing
spaces; leading spaces still count. Emails are compared after trimming white
space at both ends and lower-casing. Values are always data in column
expressions, never spliced into SQL text, so quotes match literally.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def name_key(col: Column | str) -> Column:
    col = F.col(col) if isinstance(col, str) else col
    return F.lower(F.rtrim(col))


def email_key(col: Column | str) -> Column:
    col = F.col(col) if isinstance(col, str) else col
    return F.lower(F.regexp_replace(col, r"(?U)^\s+|\s+$", ""))
