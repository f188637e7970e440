"""headway: a Spark-native pipeline for real-time public-transport feeds.

It decodes archived GTFS-Realtime snapshots, lands them as JSON lines by local
service date, validates and cleans the landed trip updates into a silver table,
computes daily punctuality metrics per route (gold), keeps a live 5-minute
delay table with Structured Streaming, and publishes and reconciles the daily
results with safe, whole-day reruns.

Every operator is a DataFrame -> DataFrame function or a Spark job taking
explicit paths, so one job can process one day or a whole backfill.
"""

__all__ = ["functions", "sources", "operators", "sinks", "streaming", "plans"]
