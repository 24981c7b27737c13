"""Predictive process monitoring on Spark.

Trains models on an event log to predict the remaining activities and remaining time of a running
case, and classifies each case's risk of breaching its service-level agreement (SLA).
"""

__version__ = "0.1.0"
