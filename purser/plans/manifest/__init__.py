"""The manifest pipeline: merge, clean, derive features, report and chart."""
