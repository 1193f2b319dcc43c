"""Retail sales analytics on Spark.

Loads product, store and sales tables under declared types, checks them for
nulls and duplicates, standardizes mixed-layout sale dates, enriches sales with
their product and store, bands prices, reports revenue and volume, exports the
results and reconciles exports against their inputs. Landed sales feed files
are typed, validated, merged and streamed with the same building blocks.

Every operator is a lazy ``DataFrame -> DataFrame`` function or a ``Column``
builder over Spark's built-in expressions, so Catalyst prunes columns, pushes
filters into scans and plans the shuffles.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
