"""shelfwise: a retail warehouse built from Spark DataFrame operators.

Raw shop tables (customers, orders, order items, products, distribution
centers) are staged, joined into a star schema of dimensions and facts, and
rolled up into finance marts. The item fact loads incrementally, the product
catalogue keeps a type-2 history, and data tests plus reconciliation checks
guard every build.
"""

__version__ = "0.1.0"
