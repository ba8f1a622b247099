"""stockflow: order fulfilment and inventory analytics on Spark DataFrames.

The library validates raw orders, skips ids that were already accepted,
allocates stock greedily in arrival order, raises reorder alerts, keeps
error and run audit tables, reconciles runs and reports on fulfilment,
revenue, products, stock health, errors and customer tiers.

Every operator is a function from DataFrames to DataFrames.  Only the
sequential stock allocation runs as Python (an Arrow-batched fold over
rows sorted by stock key); everything else is Catalyst-planned.
"""

__version__ = "0.1.0"
