"""Date key and masking functions for SQL, such as ``SELECT date_id(ts), static_mask(email) ...``.

These are SQL UDFs, which Spark inlines into the query plan, so they add no call overhead.
"""

import re

from pyspark.sql import SparkSession

from quayside.functions.masks import STATIC_MASK

_TIMESTAMP_TO_INT_SIGNATURE = "(at TIMESTAMP_NTZ) RETURNS INT"
_STRING_TO_STRING_SIGNATURE = "(text STRING) RETURNS STRING"

SQL_FUNCTIONS = {
    "date_id": f"{_TIMESTAMP_TO_INT_SIGNATURE} RETURN year(at) * 10000 + month(at) * 100 + day(at)",
    "short_date_id": f"{_TIMESTAMP_TO_INT_SIGNATURE} RETURN year(at) % 100 * 10000 + month(at) * 100 + day(at)",
    "month_id": f"{_TIMESTAMP_TO_INT_SIGNATURE} RETURN year(at) * 100 + month(at)",
    "full_mask": f"{_STRING_TO_STRING_SIGNATURE} RETURN repeat('*', length(text))",
    "static_mask": f"{_STRING_TO_STRING_SIGNATURE} RETURN nvl2(text, '{STATIC_MASK}', NULL)",
}


def register_functions(spark: SparkSession, statement: str) -> None:
    """Register the SQL UDFs that ``statement`` calls as temporary functions in the session."""
    for name, definition in SQL_FUNCTIONS.items():
        if re.search(rf"\b{name}\s*\(", statement, re.IGNORECASE):
            spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}{definition}")
