"""Job entry points. Each takes a SparkSession and a directory of input tables and returns a DataFrame.

Jobs that write tables also accept a `warehouse`, as a path or a `Warehouse` instance. If omitted, they use an
empty temporary warehouse that exists for the lifetime of the application.
"""
