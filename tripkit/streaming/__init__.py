"""Structured Streaming versions of the cleaning, demand, zone-activity and
resubmission jobs.

Every job reads new files of a folder as they arrive, keeps its progress
and state in a checkpoint folder, and writes through a sink that tolerates
replays, so a stopped or crashed job resumes where it left off without
losing or double-counting rows. Results do not depend on how the input is
split into micro-batches or in which order files arrive.
"""
