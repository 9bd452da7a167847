"""Operators that prepare text for language-model training.

Near-duplicate grouping, token files, benchmark decontamination, language-model
and quality scores, rule filters, line deduplication, source mixing, secret
scans, web archives, source audits, article extraction and phrase statistics.
``jobs`` has one job per operator over stored tables.
"""
