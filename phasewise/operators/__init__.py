"""Lazy DataFrame operators: filters, membership rows, distributions, rankings,
interval checks, pattern search and approximate summaries."""
