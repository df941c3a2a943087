"""Unit economics of an order-and-delivery business, as Spark DataFrame jobs.

From four tables (orders with baskets, a product catalogue, and customer and
courier event logs) the package computes daily and cumulative revenue;
ARPU, ARPPU and AOV; revenue shares of new users and of products; VAT,
operating costs and gross profit; plus the diagnostics, data-quality checks,
load and publish jobs and streaming counters around them.
"""

__version__ = "0.1.0"
