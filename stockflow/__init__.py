"""Order, inventory and manufacturing data work on Spark.

The library loads and validates the operational tables of a maker of
configurable goods, applies bulk changes (inserts, updates, upserts, cascading
deletes), posts order lines against stock in batches or as a stream, produces
sales and operations reports and generates related datasets at any scale.
Every operation is a function from DataFrames to DataFrames.
"""

from stockflow.sources.tables import Tables, load_tables

__all__ = ["Tables", "load_tables"]
