"""Retail analytics on Spark.

Composable DataFrame jobs that turn an ERP extract (sales, lines, stock
ledger, stock counts, purchases, customers, products) into customer
segments, retention and cohort rates, return forecasts, revenue and quote
reports, ABC inventory analysis, replenishment suggestions, atypical-sale
alerts, cross-sell rules, personal baskets and everyday business answers.

Layout:
  sources/    reading the extract, lake layers, publishing sinks, import log
  functions/  column-level helpers (dates, rounding, ratios, schema shaping)
  operators/  reusable relational building blocks (latest row per key,
              ordered prefix sums, quantile scoring, sequence gaps, pairs)
  plans/      the analyses, one module per business area
  streaming/  incremental ingestion with Structured Streaming
"""

DEFAULT_AS_OF = "2025-07-01 00:00:00"
