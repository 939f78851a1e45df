"""Models for parcel risk, volume forecasting, segmentation and breach root cause analysis."""
