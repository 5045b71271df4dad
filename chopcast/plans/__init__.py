"""Batch jobs that compose operators into pipelines from inputs to output locations.

Every job is idempotent: rerunning it after an interruption or a success gives the same result.
"""
