"""tillroll: retail order analytics on Spark.

Audits customer, product and order-line data, cleans it into a raw layer,
joins it into enriched customer, product and order tables, and reports
profit by year, category and customer. Landing files (Excel workbooks, CSV
price lists and JSON order files) are decoded where they are stored and
merged incrementally, in batch or as streams.
"""

__version__ = "0.1.0"
