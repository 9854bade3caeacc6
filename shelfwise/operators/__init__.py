"""DataFrame-to-DataFrame operators of the warehouse.

Each operator takes lazy DataFrames and returns a lazy DataFrame, so a chain
of them compiles into one Catalyst plan; only the plans and stores write.
"""
