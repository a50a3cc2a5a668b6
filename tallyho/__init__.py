"""tallyho: Spark jobs for yearly count tables, text token counts and escape-time rasters.

Every public function is a DataFrame transformation (or a small job built from them) so that
Catalyst plans the whole query: filters and projections reach the Parquet scan, aggregations
run partial-then-final, and only the escape-time loop leaves the JVM (as an Arrow-batched
pandas UDF).
"""

__version__ = "0.1.0"
