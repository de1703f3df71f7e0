"""orderscope: order-fulfilment marts, order search, governed metrics and
search observability as Spark DataFrame, SQL and Structured Streaming jobs.

Modules:
    sources     typed reads of the raw tables, conformed appends, JSON lines
    functions   column expressions: name normalization, tokens, JSON cleanup
    operators   DataFrame -> DataFrame building blocks (marts, metrics, search)
    plans       end-to-end jobs composed from operators
    streaming   Structured Streaming variants of the search and trace jobs
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
