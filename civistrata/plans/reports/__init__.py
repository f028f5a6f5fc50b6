"""Dashboard series, rankings, trends and summaries."""
