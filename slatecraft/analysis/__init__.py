"""Exploratory log analysis: profiling, activity, weighted signals, popularity and join audits."""
