"""starloom: a Spark-native loader for a retail dimensional warehouse.

From full exports of eight operational tables it stages and validates the
data, maintains seven slowly changing dimensions (soft deletes, in-place
overwrites and versioned history), upserts a sales fact and appends
month-by-store sales totals.  Every operator is a function from DataFrames to
DataFrames; Spark plans and runs the work.
"""

from starloom.specs import DIMENSIONS, SALES, dimension_spec

__all__ = ["DIMENSIONS", "SALES", "dimension_spec"]
