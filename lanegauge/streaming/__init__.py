"""Tables maintained incrementally by Structured Streaming.

Each stream owns one directory containing its checkpoint and tables. When restarted on the same
directory, it resumes without losing or duplicating input. No stream uses a watermark: late rows
are never dropped, so the final table always matches the output of the equivalent batch job.
"""
