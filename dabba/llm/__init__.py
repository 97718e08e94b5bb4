"""Preparing text for language-model training: cleaning, deduplication,
decontamination, secret scanning, tokenisation, sharding and archives."""
