"""Restartable pipelines that chain multiple jobs and reports."""
