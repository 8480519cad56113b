"""Streaming jobs that keep tables up to date as files arrive.

None uses a watermark, because late files and order lines must always be processed. Results do not
depend on arrival order, micro-batch boundaries or restarts.
"""
