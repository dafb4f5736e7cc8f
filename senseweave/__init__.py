"""Multimodal context analytics for fleets of wearable assistants, on Apache Spark."""

__version__ = "0.1.0"
