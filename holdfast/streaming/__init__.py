"""Structured Streaming jobs over file sources.

Each job processes all data that has arrived since its last run, then returns its result table. Its checkpoint is stored
in `<output>/checkpoint`, alongside its tables, so rerunning with the same `output` resumes where it stopped.
"""
