"""Retail analytics on a sales fact table with customer and product dimensions."""
