"""Structured Streaming jobs that incrementally update stored tables as files arrive.

Input may arrive out of order, and late data is never dropped. Each ``start_*`` function takes a
stream and a store directory and returns the running query. Restarting with the same directory
resumes from the checkpoint.
"""
