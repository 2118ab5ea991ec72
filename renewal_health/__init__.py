"""renewal_health: subscription usage and renewal-risk analytics on Spark.

Extracts in any header layout are conformed onto canonical fields and turned into a
scored history (one row per customer and snapshot date); jobs in
`renewal_health.jobs` compute pool metrics, reports, plan- and request-driven
analyses and incremental updates from it. See the README for the job list.
"""
