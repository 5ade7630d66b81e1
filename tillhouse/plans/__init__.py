"""Batch jobs that build, validate, correct and publish the warehouse."""
