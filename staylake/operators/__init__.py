"""Distributed building blocks shared by several jobs."""
