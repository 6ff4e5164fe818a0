"""Retail-banking transaction lakehouse on Spark: ingest, fraud rules, bronze/silver/gold
layers, warehouse loads, merges and Customer 360 views."""
