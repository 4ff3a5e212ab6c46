"""Data sketches: approximate summaries with bounded memory and known error bounds."""
