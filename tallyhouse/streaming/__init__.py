"""Streaming tables that are eventually consistent with their batch counterparts.

None of these streams uses a watermark, because corrections can arrive weeks late and must still be
applied. State is therefore stored in tables, where it can grow, rather than in the executors'
state stores.
"""
