"""Jobs: named queries over a source location, and the stateful runs.

Every public job takes ``(spark, location)`` where ``location`` is the folder
holding the source tables, and returns a DataFrame.
"""
