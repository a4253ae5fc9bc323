"""Incremental jobs: resumable refresh of the register and the line table, and streaming counts."""

__all__ = []
