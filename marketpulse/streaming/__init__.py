"""Structured Streaming forms of the tick pipeline: sources, windowed bars with
watermarks, anomalies, alerts, sinks and the long-running job."""
