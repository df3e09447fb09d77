"""Job-market analytics on Spark: build a data warehouse and reports from scraped job postings."""

__version__ = "0.1.0"
