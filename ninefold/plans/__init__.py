"""The atlas pipeline: clean, join, compare years, classify, attach boundaries, colour and export."""
