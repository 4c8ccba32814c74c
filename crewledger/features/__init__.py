"""Retention model features: snapshots, their data contract and the feature store."""
