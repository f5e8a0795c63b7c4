"""Customer audience analytics on Spark.

Stages raw customer, product-event, campaign and consent exports, computes
rolling engagement metrics per customer at an anchor date (or against the
clock), assigns consenting customers to marketing segments, checks data
quality, and publishes, filters, summarises and exports the resulting
audiences. Every job is a lazy DataFrame plan built from Spark's own
expressions.
"""

__version__ = "0.1.0"
