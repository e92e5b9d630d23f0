"""Utilities for the cluster's shared storage: file system access, scratch space and crash-safe tables."""
