"""Structured Streaming jobs over the messages that stations post.

Every job is a function of a session, the folder of input tables and an output folder. Started again
on the same output folder, it goes on where it stopped and returns all it has produced so far.
"""
