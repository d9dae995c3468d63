"""Batch and streaming analytics for the CPU, memory, disk and network metrics of a host fleet."""

__version__ = "0.1.0"
