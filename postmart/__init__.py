"""postmart: a Spark-native warehouse for messaging-channel posts and their images.

Posts land from chat exports, daily scrape snapshots and live feed pulls; photos
land in an image store and an object detector labels them.  The package turns
those landing tables into a star schema (channel and date dimensions, post and
image-enrichment facts, an engagement mart), checks its quality, and answers
engagement, timeline and detection reports.  Everything is expressed with
DataFrames, Spark SQL and Structured Streaming so that it runs unchanged from a
laptop to a large cluster.

Layout:
  functions/  column expressions (text measures, dates, paths, JSON fields, boxes, rounding)
  sources/    readers and parsers for the landing formats
  operators/  reusable relational building blocks (sequence ids, substring key join, top-k)
  plans/      the models, marts, reports and checks, as DataFrame -> DataFrame functions
  streaming/  incremental ingest and continuously maintained aggregates
  sinks/      table publication (append, atomic replace, merge)
"""

__version__ = "0.1.0"
