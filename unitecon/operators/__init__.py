"""Reusable domain operators: orders and baskets, users, products, couriers, costs."""
