"""tickspark: exchange market-data analytics on Spark.

Instrument masters, quote logs, one-minute option bars, broker order logs,
position ledgers and exported option-strategy reports, processed as
DataFrame and Structured Streaming jobs. Every job is a function from
DataFrames (or a table folder) to a DataFrame; nothing here talks to a broker.
"""

__all__ = ["session", "schemas"]
