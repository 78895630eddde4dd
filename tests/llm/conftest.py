"""Disable Hypothesis deadlines: property tests check correctness, and Spark may compete for the same cores."""

from hypothesis import settings

settings.register_profile("untimed", deadline=None)
settings.load_profile("untimed")
