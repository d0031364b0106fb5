"""orderpulse: order analytics on Spark.

Orders of chemical and industrial products arrive as JSON, either as a live
message topic or as a JSON-lines history. Each order is attached to every
industry of its customer, stored as a date-partitioned order-industry table,
and analysed: which industries' mean order amount over the last 24 hours moved
most against their 30-day mean, plus the rollups, audits and data-quality
reports a data team needs around that question.

Every job is a DataFrame transformation, so the same code serves batch runs
and Structured Streaming micro-batches.
"""

__version__ = "0.1.0"
