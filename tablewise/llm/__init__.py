"""Operators for preparing text corpora: search, quality and toxicity
scoring, de-duplication, decontamination, page extraction, web captures and
tokenisation."""
