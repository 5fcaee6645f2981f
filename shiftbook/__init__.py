"""shiftbook: work-time analytics for a whole workforce on Apache Spark.

Clock-in and clock-out records become daily hours against a target, monthly, weekly and
yearly totals, weekday averages, arrival and exit histograms, long-day and weekend
categories and per-person summaries, plus team rollups, data-quality checks, interval
analytics, streams and learned views. Operators live in `shiftbook.operators`, query
runners in `shiftbook.plans`, streaming jobs in `shiftbook.streaming`.
"""

__version__ = "0.1.0"
