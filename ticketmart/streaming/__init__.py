"""Streaming queries that update tables as files and raw rows arrive.

No query uses a watermark, because a row may arrive years late and must still be counted. Every
micro-batch is idempotent, so a restarted query neither loses nor duplicates rows.
"""
