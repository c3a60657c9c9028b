"""Runnable jobs of (spark, root) with default parameters, and their reference SQL."""
