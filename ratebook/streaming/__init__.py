"""Structured Streaming jobs for incoming rate files and the message feed.

Each job takes a streaming DataFrame and returns a `DataStreamWriter`. Pass the writer to
`runner.run_available_now` to process the available data, or to `runner.start_with_interval` to
keep it running. Rates and messages can arrive arbitrarily late, so no job uses a watermark: late
data is never dropped, and results do not depend on arrival order, batch boundaries or restarts.
"""
