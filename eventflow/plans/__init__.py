"""Named jobs over the project's tables.

Each job is a function ``(spark, base) -> DataFrame`` where ``base`` is the
folder holding the input tables as ``<name>.parquet``.  Jobs only declare the
plan; nothing is collected to the driver.
"""
