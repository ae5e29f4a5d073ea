"""Structured Streaming jobs that keep stored tables up to date as files arrive.

Files can arrive late and out of order, so no job uses a watermark or depends on arrival order or
batch boundaries. Each resumes from its checkpoint in the store without losing or duplicating rows.
"""
