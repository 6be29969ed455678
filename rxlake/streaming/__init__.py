"""Structured Streaming jobs that process a feed's table as new files arrive.

No job sets a watermark, so late data is never dropped. Each job stores its checkpoint alongside its output, so
restarting with the same output directory neither loses nor duplicates records.
"""
