"""Strict parsing of extraction-time text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from marketlens.functions.numeric import trim_blanks

TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"


def parse_time_text(col: Column, what: str = "extracted_at") -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text (UTC, no zone) -> TIMESTAMP_NTZ.

    Surrounding blanks are ignored and NULL stays NULL.  Parsing has no time
    zone, so the session's zone does not matter.  Text that is not a valid time
    fails the job instead of turning into NULL: under ANSI mode the parser
    raises by itself, otherwise ``raise_error`` does.
    """
    text = trim_blanks(col)
    parsed = F.to_timestamp_ntz(text, F.lit(TIME_FORMAT))
    return F.when(
        text.isNotNull() & parsed.isNull(),
        F.raise_error(F.concat(F.lit(f"unparsable {what}: "), text)).cast("timestamp_ntz"),
    ).otherwise(parsed)
