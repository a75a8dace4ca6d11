"""tierwise: monthly website audience segmentation, campaign back-testing and
tiering on Spark."""

__version__ = "0.1.0"
