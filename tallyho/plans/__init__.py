"""Named queries: each reads its tables from a folder and returns the result DataFrame.

Every query has the signature ``(spark, folder) -> DataFrame``; the building blocks they are
made of take and return DataFrames and can be reused on any input of the same shape.
"""
