"""Anomaly scoring and flagging for documents."""
